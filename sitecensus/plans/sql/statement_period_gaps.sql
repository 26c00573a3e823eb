WITH e AS (
  SELECT company_id, statement_family,
    unnest(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS period
  FROM statement_units
), m AS (
  SELECT DISTINCT company_id, statement_family,
    CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1 AS m
  FROM e
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND statement_family IS NOT NULL
    AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
), a AS (
  SELECT company_id, statement_family, count(*) AS months, min(m) AS f, max(m) AS l
  FROM m GROUP BY company_id, statement_family
)
SELECT company_id, statement_family,
  printf('%04d-%02d', f // 12, f % 12 + 1) AS first_period,
  printf('%04d-%02d', l // 12, l % 12 + 1) AS latest_period,
  months, CAST(l - f + 1 - months AS BIGINT) AS gap_months
FROM a
