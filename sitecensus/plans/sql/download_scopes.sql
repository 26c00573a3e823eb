WITH s AS (
  SELECT 'statements' AS scope, * FROM inventory_files WHERE format IN ('excel', 'pdf') AND content_kind = 'financial_statement'
  UNION ALL
  SELECT 'candidates', * FROM inventory_files
  WHERE format IN ('excel', 'pdf') AND content_kind IN ('financial_statement', 'budget', 'model', 'board_deck')
  UNION ALL
  SELECT 'all_excel_pdf', * FROM inventory_files WHERE format IN ('excel', 'pdf')
), scopes(scope) AS (VALUES ('statements'), ('candidates'), ('all_excel_pdf'))
SELECT scopes.scope, count(s.scope) AS files,
  round_even(coalesce(sum(s.size), 0) / 1048576, 2) AS size_mb,
  round_even(coalesce(sum(s.size), 0) / 1048576 / 3 / 60, 1) AS eta_minutes
FROM scopes LEFT JOIN s ON s.scope = scopes.scope
GROUP BY scopes.scope
