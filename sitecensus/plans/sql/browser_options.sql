WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), v AS (
  SELECT DISTINCT 'content_kind' AS facet, content_kind AS value FROM f WHERE content_kind IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'format', format FROM f WHERE format IS NOT NULL
)
SELECT facet, value,
  CAST(row_number() OVER (PARTITION BY facet ORDER BY
    CASE WHEN facet = 'content_kind' THEN list_position(['financial_statement', 'budget', 'model', 'board_deck', 'investor_update', 'cap_table', 'valuation', 'diligence', 'legal', 'financing', 'other'], value) END NULLS LAST, value) AS INTEGER) AS position
FROM v
