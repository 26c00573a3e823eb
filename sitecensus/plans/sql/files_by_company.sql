WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
)
SELECT company_id, count(*) AS file_count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, company_id) AS INTEGER) AS rank
FROM f WHERE company_id IS NOT NULL GROUP BY company_id
