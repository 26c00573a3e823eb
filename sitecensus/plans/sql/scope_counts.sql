WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT count(*) FILTER (WHERE coalesce(is_excel_pdf, false)) AS excel_pdf,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND coalesce(is_core_kind, false)) AS core,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'financial_statement') AS statements
FROM f
