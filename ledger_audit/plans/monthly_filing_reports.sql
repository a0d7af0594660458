-- The full report of every month: numbering per month, all ledger columns, scans, links, empty review columns.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
m AS (SELECT *, strftime(inv_ts, '%Y%m') AS period FROM parsed
      WHERE inv_ts IS NOT NULL),
d AS (
  SELECT *, row_number() OVER (PARTITION BY period, vendor_name, invoice_no, property, billing_cat, gross_amt
                               ORDER BY inv_ts NULLS LAST, row_id) AS k
  FROM m
),
f AS (SELECT *, CASE WHEN k > 1 THEN 0 ELSE gross_amt END AS first_amt FROM d),
t AS (
  SELECT *, CASE WHEN invoice_no IS NOT NULL THEN coalesce(sum(first_amt) OVER (PARTITION BY period, invoice_no), 0) END
         AS invoice_total
  FROM f
),
kept AS (
  SELECT * FROM t WHERE invoice_no IS NOT NULL AND abs(invoice_total) >= 2000
    AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%')
),
p AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY invoice_total DESC NULLS LAST, vendor_name ASC NULLS LAST, invoice_no ASC NULLS LAST,
                 property ASC NULLS LAST, billing_cat ASC NULLS LAST, gross_amt DESC NULLS LAST,
                 inv_ts ASC NULLS LAST, row_id) AS position FROM kept),
r AS (SELECT *, CASE WHEN lag(invoice_no) OVER (PARTITION BY period ORDER BY position) = invoice_no THEN 0 ELSE 1 END
         AS is_first FROM p),
n AS (SELECT *, sum(is_first) OVER (PARTITION BY period ORDER BY position ROWS UNBOUNDED PRECEDING) AS seq_no FROM r),
x AS (
  SELECT invoice_no, CASE WHEN regexp_full_match(coalesce(image_1, ''), '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE image_1 END AS image_1, CASE WHEN regexp_full_match(coalesce(image_2, ''), '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE image_2 END AS image_2, CASE WHEN regexp_full_match(coalesce(image_3, ''), '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE image_3 END AS image_3, CASE WHEN regexp_full_match(coalesce(image_4, ''), '[\s\pZ\x{0B}\x{85}]*') THEN '0' ELSE image_4 END AS image_4
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) AS k FROM invoice_images) WHERE k = 1
),
q AS (
  SELECT *, year(inv_ts) || ' Q' || quarter(inv_ts) || ' Invoices' AS cur_folder,
         year(inv_ts + INTERVAL 3 MONTH) || ' Q' || quarter(inv_ts + INTERVAL 3 MONTH) || ' Invoices' AS next_folder
  FROM n
)
SELECT period, CAST(seq_no AS BIGINT) AS seq_no, row_id, q.vendor_name, q.vendor_code, q.invoice_no, q.property, q.property_hid, q.billing_cat, q.billing_cat_type, q.owner, q.gross_amt, q.net_amt, q.interest, q.entity_tax_paid_amt, q.inv_date, q.billing_date, q.acct_date, q.addr_1, q.color_code, q.line_desc, q.source_file, q.loaded_at,
       CAST(first_amt AS DECIMAL(18,2)) AS first_amt, CAST(invoice_total AS DECIMAL(28,2)) AS invoice_total,
       coalesce(x.image_1, '0') AS image_1, coalesce(x.image_2, '0') AS image_2, coalesce(x.image_3, '0') AS image_3, coalesce(x.image_4, '0') AS image_4,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_1, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '")' ELSE '0' END AS web_link_1_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_1, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '")' ELSE '0' END AS web_link_1_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_2, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '")' ELSE '0' END AS web_link_2_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_2, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '")' ELSE '0' END AS web_link_2_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_3, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '")' ELSE '0' END AS web_link_3_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_3, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '")' ELSE '0' END AS web_link_3_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_4, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '")' ELSE '0' END AS web_link_4_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_4, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '", "' || 'www.dropbox.com\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '")' ELSE '0' END AS web_link_4_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_1, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_1_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_1, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_1, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_1_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_2, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_2_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_2, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_2, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_2_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_3, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_3_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_3, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_3, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_3_next,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_4, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || cur_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_4_cur,
       CASE WHEN is_first = 1 AND regexp_replace(coalesce(x.image_4, '0'), '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') NOT IN ('0', 'nan') THEN '=HYPERLINK("' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '", "' || 'F:\Images MP-BC-AP R4Q2\' || next_folder || '\' || replace(coalesce(x.image_4, '0'), '"', '""') || '")' ELSE '0' END AS drive_link_4_next,
       CASE WHEN is_first = 1 THEN 'S20' || substr(period, 3, 4) || '-' || printf('%03d', seq_no) || '.pdf' ELSE '0' END AS filing_name,
       '' AS combined_sales_tax, '' AS state_sales_tax, '' AS county_sales_tax, '' AS other_local_tax,
       '' AS other_entity_tax, '' AS tax_excluded_sum, '' AS review_notes
FROM q LEFT JOIN x ON q.invoice_no = x.invoice_no
