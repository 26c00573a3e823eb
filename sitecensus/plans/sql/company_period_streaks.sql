WITH e AS (
  SELECT company_id, unnest(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS period FROM statement_units
), m AS (
  SELECT DISTINCT company_id, CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1 AS m
  FROM e
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
), i AS (
  SELECT company_id, m, m - row_number() OVER (PARTITION BY company_id ORDER BY m) AS island FROM m
), r AS (
  SELECT company_id, island, count(*) AS len, min(m) AS s, max(m) AS t FROM i GROUP BY company_id, island
), b AS (
  SELECT company_id, len, s, t, row_number() OVER (PARTITION BY company_id ORDER BY len DESC, s) AS k FROM r
), a AS (
  SELECT company_id, sum(len) AS months, min(s) AS first, max(t) AS last FROM r GROUP BY company_id
)
SELECT a.company_id, CAST(a.months AS BIGINT) AS months, CAST(b.len AS INTEGER) AS longest_run,
  printf('%04d-%02d', b.s // 12, b.s % 12 + 1) AS run_start,
  printf('%04d-%02d', b.t // 12, b.t % 12 + 1) AS run_end,
  CAST(a.last - a.first + 1 - a.months AS BIGINT) AS gap_months
FROM a JOIN b ON b.company_id = a.company_id AND b.k = 1
