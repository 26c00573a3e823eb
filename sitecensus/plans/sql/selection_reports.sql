WITH sel AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final') OR (site_copy IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM inventory_files WHERE site_copy IN ('live', 'final'))))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), cells AS (
  SELECT 'company' AS report, company_id AS row_label, '' AS column_label FROM sel
  UNION ALL SELECT 'fund', fund, '' FROM sel
  UNION ALL SELECT 'site_copy', site_copy, '' FROM sel
  UNION ALL SELECT 'kind', content_kind, '' FROM sel WHERE is_excel_pdf
  UNION ALL SELECT 'mix_matrix', company_id, content_kind FROM sel WHERE is_excel_pdf
  UNION ALL SELECT 'coverage_matrix', company_id, content_kind FROM sel WHERE is_excel_pdf AND content_kind <> 'other'
  UNION ALL SELECT 'family', statement_family, '' FROM statement_units WHERE file_path IN (SELECT file_path FROM sel)
)
SELECT report, row_label, column_label, count(*) AS rows FROM cells
WHERE row_label IS NOT NULL AND column_label IS NOT NULL GROUP BY ALL
