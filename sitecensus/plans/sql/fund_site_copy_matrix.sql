WITH src AS (SELECT * FROM inventory_files), k AS (
  SELECT fund AS r, site_copy AS c FROM src WHERE fund IS NOT NULL AND site_copy IS NOT NULL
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
SELECT rr.r AS fund, cr.c AS site_copy, coalesce(cnt.n, 0) AS file_count, false AS is_margin,
  CAST(rr.rk AS INTEGER) AS fund_rank, CAST(cr.ck AS INTEGER) AS site_copy_rank
FROM rr CROSS JOIN cr LEFT JOIN cnt ON cnt.r = rr.r AND cnt.c = cr.c
UNION ALL SELECT r, NULL, n, true, CAST(rk AS INTEGER), NULL FROM rr
UNION ALL SELECT NULL, c, n, true, NULL, CAST(ck AS INTEGER) FROM cr
UNION ALL SELECT NULL, NULL, count(*), true, NULL, NULL FROM k HAVING count(*) > 0
