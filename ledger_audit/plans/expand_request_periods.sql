-- Calendar months each valid request covers: every month from its smallest to its largest.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM report_requests ORDER BY request_id),
p AS (
  SELECT request_id, regexp_replace(year_text, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS y,
         list_transform(string_split(months_text, ','), lambda x: regexp_replace(x, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS items
  FROM r
),
c AS (
  SELECT *, coalesce(regexp_full_match(y, '\d{4}'), false) AS year_ok,
         coalesce(len(items) >= 1 AND list_bool_and(list_transform(items,
                  lambda x: regexp_full_match(x, '\d+') AND coalesce(TRY_CAST(x AS INTEGER) BETWEEN 1 AND 12, false))),
                  false) AS months_ok
  FROM p
),
v AS (
  SELECT request_id, year_ok AND months_ok AS valid,
         CASE WHEN NOT year_ok THEN 'year' WHEN NOT months_ok THEN 'months' END AS reason,
         CASE WHEN year_ok AND months_ok THEN CAST(y AS INTEGER) END AS year,
         CASE WHEN year_ok AND months_ok THEN list_transform(items, lambda x: CAST(x AS INTEGER)) END AS months
  FROM c
)
SELECT request_id, year, CAST(month AS INTEGER) AS month, list_contains(months, CAST(month AS INTEGER)) AS typed
FROM (SELECT *, unnest(range(list_min(months), list_max(months) + 1)) AS month FROM v WHERE valid)
