-- Store files filed in more than one folder of one root.
SELECT root, file_name, list_sort(list_distinct(list(folder))) AS folders, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM image_files GROUP BY root, file_name HAVING count(DISTINCT folder) >= 2
