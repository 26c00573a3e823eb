WITH v AS (
  SELECT DISTINCT 'site_copy' AS facet, site_copy AS value FROM inventory_files WHERE site_copy IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'fund', fund FROM inventory_files WHERE fund IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'company', company_id FROM inventory_files WHERE company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position FROM v
