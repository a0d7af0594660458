-- Earliest and latest date dated in 2024 months 1-3 and the number of such lines.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
)
SELECT min(inv_ts) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS first_ts,
       max(inv_ts) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS last_ts,
       CAST(count(*) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS BIGINT) AS matches
FROM parsed
