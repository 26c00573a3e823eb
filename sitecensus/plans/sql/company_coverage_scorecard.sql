WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), a AS (
  SELECT company_id,
    count(*) AS total_files,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false)) AS excel_pdf,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND format = 'excel') AS excel,
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND format = 'pdf') AS pdf,
    round_even(coalesce(sum(size), 0) / 1048576, 1) AS size_mb,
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
    count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND content_kind = 'other') AS other,
    coalesce(string_agg(DISTINCT fund, ', ' ORDER BY fund), '') AS funds,
    coalesce(string_agg(DISTINCT site_copy, ', ' ORDER BY site_copy), '') AS site_copies,
    count(DISTINCT top_folder) AS top_folders
  FROM f GROUP BY company_id
), s AS (
  SELECT *,
    financial_statement > 0 AS has_financial_statement, budget > 0 AS has_budget, model > 0 AS has_model,
    board_deck > 0 AS has_board_deck, investor_update > 0 AS has_investor_update, cap_table > 0 AS has_cap_table,
    CAST((financial_statement > 0)::INT + (budget > 0)::INT + (model > 0)::INT + (board_deck > 0)::INT
         + (investor_update > 0)::INT + (cap_table > 0)::INT AS INTEGER) AS coverage_score
  FROM a
)
SELECT company_id, total_files, excel_pdf, excel, pdf, size_mb,
  financial_statement, budget, model, board_deck, investor_update, cap_table, valuation, diligence, legal, financing, other,
  has_financial_statement, has_budget, has_model, has_board_deck, has_investor_update, has_cap_table,
  coverage_score,
  CASE WHEN coverage_score = 0 THEN 'none' WHEN coverage_score = 1 THEN 'thin' WHEN coverage_score <= 3 THEN 'partial'
       WHEN coverage_score <= 5 THEN 'strong' ELSE 'full' END AS coverage_label,
  funds, site_copies, top_folders,
  CAST(row_number() OVER (ORDER BY coverage_score DESC, financial_statement DESC, budget DESC, excel_pdf DESC, company_id) AS INTEGER) AS rank
FROM s
