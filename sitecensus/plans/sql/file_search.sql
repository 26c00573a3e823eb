WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), m AS (
  SELECT * FROM f WHERE content_kind IS NOT NULL AND format IS NOT NULL
), p AS (
  SELECT row_number() OVER (ORDER BY company_id NULLS LAST, content_kind NULLS LAST, file_name NULLS LAST,
      file_path NULLS LAST, fund NULLS LAST, site_copy NULLS LAST, kind_source NULLS LAST, format NULLS LAST,
      top_folder NULLS LAST, size_mb NULLS LAST, webUrl NULLS LAST) AS position, *
  FROM m
)
SELECT CAST(position AS INTEGER) AS position, company_id, fund, site_copy, content_kind, kind_source, format,
  file_name, top_folder, size_mb, file_path, webUrl, (SELECT count(*) FROM m) AS match_count
FROM p WHERE position <= 5000
