WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT company_id, count(*) AS files,
  count(*) FILTER (WHERE content_kind = 'financial_statement') AS statements,
  round_even(coalesce(sum(size), 0) / 1048576, 2) AS size_mb,
  round_even(coalesce(sum(size), 0) / 1048576 / 3 / 60, 1) AS eta_minutes
FROM f
WHERE format IN ('excel', 'pdf') AND content_kind IN ('financial_statement', 'budget', 'model', 'board_deck')
GROUP BY company_id
