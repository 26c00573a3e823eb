WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT company_id, count(*) AS total_files,
  round_even(coalesce(sum(size), 0) / 1048576, 1) AS size_mb,
  coalesce(string_agg(DISTINCT fund, ', ' ORDER BY fund), '') AS funds,
  coalesce(string_agg(DISTINCT site_copy, ', ' ORDER BY site_copy), '') AS site_copies,
  count(DISTINCT top_folder) AS top_folders,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false)) AS excel_pdf,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND format = 'excel') AS excel,
  count(*) FILTER (WHERE coalesce(is_excel_pdf, false) AND format = 'pdf') AS pdf
FROM f GROUP BY company_id
