WITH m AS (
  SELECT file_path, max(CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END) AS modified FROM inventory_files
  WHERE format IN ('excel', 'pdf') AND content_kind = 'financial_statement' AND file_path IS NOT NULL
  GROUP BY file_path
), e AS (
  SELECT file_path, max(extracted_at) AS extracted FROM statement_units GROUP BY file_path
), j AS (
  SELECT m.file_path, m.modified, e.extracted,
    CASE WHEN e.extracted IS NULL THEN 'never_extracted'
         WHEN m.modified IS NOT NULL AND m.modified > e.extracted THEN 'changed_since' END AS reason
  FROM m LEFT JOIN e ON e.file_path = m.file_path
)
SELECT * FROM j WHERE reason IS NOT NULL
