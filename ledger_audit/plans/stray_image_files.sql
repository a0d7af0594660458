-- Store files that no cross-walk slot names.
WITH refs AS (
  SELECT image_1 AS f FROM invoice_images UNION SELECT image_2 FROM invoice_images
  UNION SELECT image_3 FROM invoice_images UNION SELECT image_4 FROM invoice_images
)
SELECT file_id, root, folder, file_name, size_bytes FROM image_files
WHERE file_name NOT IN (SELECT f FROM refs WHERE f IS NOT NULL)
