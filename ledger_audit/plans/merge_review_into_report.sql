-- One wide row per reviewed line with the current value of every review field.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY entered_at DESC, entry_id DESC) AS r
    FROM review_entries
  ) WHERE r = 1
)
SELECT row_id,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'combined_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'combined_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS combined_sales_tax,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'state_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'state_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS state_sales_tax,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'county_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'county_sales_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS county_sales_tax,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'other_local_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'other_local_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS other_local_tax,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'other_entity_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'other_entity_tax'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS other_entity_tax,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'tax_excluded_sum'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'tax_excluded_sum'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS tax_excluded_sum,
       CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'entity_tax_paid_amt'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(max(value) FILTER (WHERE field = 'entity_tax_paid_amt'), '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS entity_tax_paid_amt,
       max(value) FILTER (WHERE field = 'review_notes') AS review_notes,
       max(value) FILTER (WHERE field = 'tax_status') AS tax_status
FROM cur GROUP BY row_id
