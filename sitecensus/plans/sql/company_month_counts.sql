WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), u AS (
  SELECT * FROM statement_units WHERE file_path IN (SELECT file_path FROM f WHERE file_path IS NOT NULL)
), e AS (
  SELECT company_id, unnest(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS period FROM u
)
SELECT company_id, period, count(*) AS unit_count
FROM e
WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY company_id, period
