SELECT DISTINCT site_copy FROM inventory_files
WHERE site_copy IN ('live', 'final')
   OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false) AND site_copy IS NOT NULL)
