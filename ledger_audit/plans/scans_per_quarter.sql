-- Size of the scan store per root and quarter folder.
SELECT root, folder, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT file_name) AS BIGINT) AS distinct_names,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS empty_files,
       max(modified_at) AS last_modified
FROM image_files GROUP BY root, folder
