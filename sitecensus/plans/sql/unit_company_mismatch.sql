WITH o AS (
  SELECT DISTINCT file_path, company_id FROM inventory_files WHERE file_path IS NOT NULL
)
SELECT u.file_path, u.unit_index, u.company_id AS unit_company_id, o.company_id AS file_company_id
FROM statement_units u JOIN o ON o.file_path = u.file_path
WHERE u.company_id IS DISTINCT FROM o.company_id
