WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), a AS (
  SELECT company_id,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'financial_statement') AS financial_statement,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'budget') AS budget,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'model') AS model,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'board_deck') AS board_deck,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'investor_update') AS investor_update,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'cap_table') AS cap_table,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'valuation') AS valuation,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'diligence') AS diligence,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'legal') AS legal,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'financing') AS financing,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'other') AS other
  FROM f GROUP BY company_id
), s AS (
  SELECT *, CAST((financial_statement > 0)::INT + (budget > 0)::INT + (model > 0)::INT + (board_deck > 0)::INT + (investor_update > 0)::INT + (cap_table > 0)::INT AS INTEGER) AS coverage_score FROM a
), c AS (
  SELECT *, CASE WHEN coverage_score = 0 THEN 'none' WHEN coverage_score = 1 THEN 'thin' WHEN coverage_score <= 3 THEN 'partial' WHEN coverage_score <= 5 THEN 'strong' ELSE 'full' END AS coverage_label FROM s
)
SELECT coverage_label, count(*) AS companies,
  CAST(CASE coverage_label WHEN 'full' THEN 1 WHEN 'strong' THEN 2 WHEN 'partial' THEN 3 WHEN 'thin' THEN 4 ELSE 5 END AS INTEGER) AS label_order
FROM c GROUP BY coverage_label
