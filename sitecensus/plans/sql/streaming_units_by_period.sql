WITH e AS (
  SELECT unnest(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS period
  FROM statement_units
)
SELECT period, count(*) AS unit_count FROM e
WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY period
