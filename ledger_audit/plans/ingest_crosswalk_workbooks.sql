-- Cross-walk rows from uploaded cross-walk workbooks: key by label or first column, next four by position.
WITH s AS (SELECT * FROM sheet_rows WHERE starts_with(file_path, '/landing/xref/') AND sheet_idx = 0),
h AS (SELECT file_path, coalesce(nullif(list_position(cells, 'Invoice #'), 0), 1) AS k, len(cells) AS w FROM s WHERE row_idx = 0)
SELECT s.file_path, CAST(s.row_idx AS INTEGER) AS row_idx, s.cells[h.k] AS invoice_no,
       CASE WHEN h.k + 1 <= h.w THEN s.cells[h.k + 1] END AS image_1,
       CASE WHEN h.k + 2 <= h.w THEN s.cells[h.k + 2] END AS image_2,
       CASE WHEN h.k + 3 <= h.w THEN s.cells[h.k + 3] END AS image_3,
       CASE WHEN h.k + 4 <= h.w THEN s.cells[h.k + 4] END AS image_4
FROM s JOIN h USING (file_path) WHERE s.row_idx > 0
