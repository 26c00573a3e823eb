WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), companies AS (
  SELECT DISTINCT company_id FROM f
), kinds(missing_kind, kind_order) AS (
  VALUES ('financial_statement', 1), ('budget', 2), ('model', 3), ('board_deck', 4), ('investor_update', 5), ('cap_table', 6)
)
SELECT c.company_id, k.missing_kind, CAST(k.kind_order AS INTEGER) AS kind_order
FROM companies c, kinds k
WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE f.company_id = c.company_id AND coalesce(f.is_excel_pdf, false) AND f.content_kind = k.missing_kind
)
