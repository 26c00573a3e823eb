WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), u AS (
  SELECT * FROM statement_units WHERE file_path IN (SELECT file_path FROM f WHERE file_path IS NOT NULL)
), src AS (
  SELECT * FROM u WHERE company_id <> '(unassigned)'
), k AS (
  SELECT company_id AS r, statement_family AS c FROM src WHERE company_id IS NOT NULL AND statement_family IS NOT NULL
), rs AS (
  SELECT r, count(*) AS n FROM k GROUP BY r
), rr AS (
  SELECT r, n, row_number() OVER (ORDER BY n DESC, r) AS rk FROM rs
), cs AS (
  SELECT c, count(*) AS n FROM k GROUP BY c
), cr AS (
  SELECT c, n, row_number() OVER (ORDER BY n DESC, c) AS ck FROM cs
), cnt AS (
  SELECT r, c, count(*) AS n FROM k GROUP BY r, c
)
SELECT rr.r AS company_id, cr.c AS statement_family, coalesce(cnt.n, 0) AS unit_count, CAST(rr.rk AS INTEGER) AS company_rank
FROM rr CROSS JOIN cr LEFT JOIN cnt ON cnt.r = rr.r AND cnt.c = cr.c
UNION ALL SELECT r, NULL, n, CAST(rk AS INTEGER) FROM rr
UNION ALL SELECT NULL, c, n, NULL FROM cr
UNION ALL SELECT NULL, NULL, count(*), NULL FROM k HAVING count(*) > 0
