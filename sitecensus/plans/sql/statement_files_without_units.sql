WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT file_path, min(company_id) AS company_id, count(*) AS rows
FROM f
WHERE coalesce(is_excel_pdf, false) AND content_kind = 'financial_statement'
  AND NOT EXISTS (SELECT 1 FROM statement_units u WHERE u.file_path = f.file_path)
GROUP BY file_path
