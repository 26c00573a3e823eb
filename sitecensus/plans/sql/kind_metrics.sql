WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'financial_statement') AS financial_statement,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'budget') AS budget,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'model') AS model,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'board_deck') AS board_deck,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'investor_update') AS investor_update,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'cap_table') AS cap_table,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'other') AS other
FROM f
