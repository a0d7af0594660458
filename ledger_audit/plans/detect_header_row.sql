-- Header row, title rows and label count of every sheet.
WITH r AS (
  SELECT *, CASE WHEN starts_with(file_path, '/landing/workbooks/') THEN 'Txn Invoice No'
                 WHEN starts_with(file_path, '/landing/xref/') THEN 'Invoice #' END AS label
  FROM sheet_rows
),
h AS (
  SELECT file_path, sheet_idx,
         min(row_idx) FILTER (WHERE list_contains(list_transform(cells, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), label)) AS header_row
  FROM r GROUP BY file_path, sheet_idx
)
SELECT h.file_path, h.sheet_idx, CAST(h.header_row AS INTEGER) AS header_row,
       CAST((SELECT count(DISTINCT s.row_idx) FROM sheet_rows s
             WHERE s.file_path = h.file_path AND s.sheet_idx = h.sheet_idx AND s.row_idx < h.header_row) AS BIGINT) AS title_rows,
       CAST((SELECT min(len(list_filter(s.cells, lambda c: c IS NOT NULL AND regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') <> ''))) FROM sheet_rows s
             WHERE s.file_path = h.file_path AND s.sheet_idx = h.sheet_idx AND s.row_idx = h.header_row) AS INTEGER) AS label_count
FROM h
