-- The padded span of 2024 months 1-3 in date order, written with a global row number.
WITH parsed AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS TIMESTAMP)
         END AS inv_ts
  FROM (SELECT *, regexp_replace(inv_date, '^\s+|\s+$', '', 'g') AS t FROM jib_lines)
),
o AS (SELECT *, row_number() OVER (ORDER BY inv_ts NULLS LAST, row_id) AS rn FROM parsed),
b AS (
  SELECT min(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS lo,
         max(rn) FILTER (WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (1, 2, 3)) AS hi
  FROM o
),
s AS (
  SELECT o.row_id, o.rn, b.lo IS NULL AS fallback,
         b.lo IS NOT NULL AND (o.rn = b.lo - 1 OR o.rn = b.hi + 1) AS pad
  FROM o, b WHERE b.lo IS NULL OR o.rn BETWEEN b.lo - 1 AND b.hi + 1
)
SELECT row_id, CAST(row_number() OVER (ORDER BY rn) AS BIGINT) AS pos, pad, fallback FROM s
