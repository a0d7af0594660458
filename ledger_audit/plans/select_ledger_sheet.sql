-- The sheet each uploaded ledger workbook is read from, by the name rule.
WITH sheets AS (
  SELECT DISTINCT file_path, sheet_idx, sheet_name,
         upper(sheet_name) LIKE '%JIB%' AND upper(sheet_name) NOT LIKE '%PIVOT%' AS hit
  FROM sheet_rows WHERE starts_with(file_path, '/landing/workbooks/')
),
chosen AS (
  SELECT file_path,
         coalesce(min(sheet_idx) FILTER (WHERE hit), min(sheet_idx) FILTER (WHERE sheet_idx = 0)) AS sheet_idx,
         coalesce(arg_min(sheet_name, sheet_idx) FILTER (WHERE hit), min(sheet_name) FILTER (WHERE sheet_idx = 0)) AS sheet_name,
         coalesce(bool_or(hit), false) AS matched
  FROM sheets GROUP BY file_path
)
SELECT file_path, CAST(sheet_idx AS INTEGER) AS sheet_idx, sheet_name, matched FROM chosen
