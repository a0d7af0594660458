-- Workload per normalised reviewer and day.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY entered_at, entry_id) AS k FROM review_entries
)
SELECT lower(regexp_replace(reviewer, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS reviewer, CAST(entered_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT row_id) AS BIGINT) AS lines, CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS corrections
FROM r GROUP BY 1, 2
