WITH v AS (
  SELECT company_id, statement_family,
    list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND regexp_full_match(x, '[0-9]{4}-(0[1-9]|1[0-2])')) AS ms
  FROM statement_units
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND statement_family IS NOT NULL
), g AS (
  SELECT company_id, statement_family, min(list_min(ms)) AS first_period, max(list_max(ms)) AS latest_period
  FROM v WHERE len(ms) > 0 GROUP BY company_id, statement_family
)
SELECT g.company_id, g.statement_family, g.first_period, g.latest_period,
  (SELECT count(*) FROM v WHERE v.company_id = g.company_id AND v.statement_family = g.statement_family
     AND list_contains(v.ms, g.latest_period)) AS units
FROM g
