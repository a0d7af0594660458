-- Current entry of each (row_id, field) and its number of versions.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id, field ORDER BY entered_at DESC, entry_id DESC) AS r
    FROM review_entries
  ) WHERE r = 1
),
n AS (SELECT row_id, field, CAST(count(*) AS BIGINT) AS versions FROM review_entries GROUP BY row_id, field)
SELECT row_id, field, value, reviewer, entered_at, entry_id, versions FROM cur JOIN n USING (row_id, field)
