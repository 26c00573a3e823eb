WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), u AS (
  SELECT * FROM statement_units WHERE file_path IN (SELECT file_path FROM f WHERE file_path IS NOT NULL)
)
SELECT count(*) AS units FROM u
