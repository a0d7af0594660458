-- Typed ledger lines from uploaded ledger workbooks, cells read by header label.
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
),
r AS (SELECT s.* FROM sheet_rows s JOIN chosen c USING (file_path, sheet_idx)),
hdr AS (
  SELECT file_path, sheet_idx, min(row_idx) AS header_row, arg_min(cells, row_idx) AS header
  FROM r WHERE list_contains(list_transform(cells, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Txn Invoice No')
  GROUP BY file_path, sheet_idx
),
p AS (
  SELECT file_path, sheet_idx, header_row,
         coalesce(nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Vendor Name'), 0), nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Name 1'), 0)) AS p_vendor,
         nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Txn Invoice No'), 0) AS p_inv, nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Property'), 0) AS p_prop, nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Billing Cat'), 0) AS p_cat,
         nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Txn Gross Amt'), 0) AS p_amt, nullif(list_position(list_transform(header, lambda c: regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')), 'Txn Inv Date'), 0) AS p_date
  FROM hdr
),
b AS (
  SELECT r.file_path, r.row_idx, r.cells, p.*
  FROM r JOIN p USING (file_path, sheet_idx)
  WHERE r.row_idx > p.header_row AND len(list_filter(r.cells, lambda c: c IS NOT NULL AND regexp_replace(c, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') <> '')) > 0
),
v AS (
  SELECT file_path, row_idx, cells[p_vendor] AS vendor_name, cells[p_inv] AS invoice_no, cells[p_prop] AS property,
         cells[p_cat] AS billing_cat, regexp_replace(cells[p_amt], '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS amt, regexp_replace(cells[p_date], '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS d
  FROM b
)
SELECT file_path, CAST(row_idx AS INTEGER) AS row_idx, vendor_name, invoice_no, property, billing_cat,
       CASE WHEN regexp_full_match(amt, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(amt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS gross_amt,
       CASE WHEN regexp_full_match(d, '\d{1,7}') THEN CAST(DATE '1899-12-30' + CAST(d AS INTEGER) AS DATE)
            WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS inv_date
FROM v
