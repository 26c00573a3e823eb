WITH a AS (
  SELECT string_split(regexp_extract(file_path, '(?s)^(.*)/', 1), '/') AS parts, company_id FROM inventory_files
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND contains(file_path, '/')
), af AS (
  SELECT array_to_string(parts[1:i], '/') AS folder, company_id
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM a)
), fc AS (
  SELECT folder, company_id, count(*) AS n FROM af GROUP BY folder, company_id
), ld AS (
  SELECT folder, company_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY n DESC, company_id) AS k FROM fc) WHERE k = 1
), o AS (
  SELECT DISTINCT file_path FROM inventory_files
  WHERE (company_id IS NULL OR company_id = '(unassigned)') AND contains(file_path, '/')
), oa AS (
  SELECT file_path, array_to_string(parts[1:i], '/') AS folder, i AS depth FROM (
    SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM (
      SELECT file_path, string_split(regexp_extract(file_path, '(?s)^(.*)/', 1), '/') AS parts FROM o))
), h AS (
  SELECT oa.file_path, oa.folder, ld.company_id, ld.n,
    row_number() OVER (PARTITION BY oa.file_path ORDER BY oa.depth DESC) AS k
  FROM oa JOIN ld ON ld.folder = oa.folder
)
SELECT file_path, company_id AS inferred_company, folder, n AS rows FROM h WHERE k = 1
