-- Every amount entry with its parsed amount.
SELECT entry_id, field, value, CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(value, '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(value, '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount, (CASE WHEN regexp_full_match(replace(regexp_replace(regexp_replace(value, '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', ''), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(round(CAST(replace(regexp_replace(regexp_replace(value, '[\s\pZ\x{0B}\x{85}]', '', 'g'), '^\$', ''), ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END) IS NOT NULL AS ok
FROM review_entries WHERE field IN ('combined_sales_tax', 'state_sales_tax', 'county_sales_tax', 'other_local_tax', 'other_entity_tax', 'tax_excluded_sum', 'entity_tax_paid_amt')
