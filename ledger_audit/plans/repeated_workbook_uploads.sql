-- Files holding exactly the same set of sheet rows as another file.
WITH f AS (SELECT file_path, count(*) AS n FROM sheet_rows GROUP BY file_path),
pairs AS (SELECT a.file_path AS x, b.file_path AS y, a.n FROM f a JOIN f b ON a.n = b.n),
same AS (
  SELECT p.x, p.y FROM pairs p
  WHERE (SELECT count(*) FROM sheet_rows r1 JOIN sheet_rows r2
           ON r1.sheet_idx = r2.sheet_idx AND r1.sheet_name = r2.sheet_name AND r1.row_idx = r2.row_idx
          AND r1.cells IS NOT DISTINCT FROM r2.cells
         WHERE r1.file_path = p.x AND r2.file_path = p.y) = p.n
),
cls AS (SELECT x AS file_path, min(y) AS original, count(*) - 1 AS copies FROM same GROUP BY x)
SELECT file_path, original, CAST(copies AS BIGINT) AS copies FROM cls WHERE copies >= 1
