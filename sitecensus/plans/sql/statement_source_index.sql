WITH sel AS (
  SELECT file_path, max(CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END) AS modified
  FROM inventory_files
  WHERE (site_copy IN ('live', 'final') OR (site_copy IS NOT NULL AND NOT EXISTS
      (SELECT 1 FROM inventory_files WHERE site_copy IN ('live', 'final'))))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
  GROUP BY file_path
), held AS (
  SELECT DISTINCT company_id, statement_family, file_path, unnest(periods) AS period FROM statement_units
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND statement_family IS NOT NULL
)
SELECT company_id, statement_family, period, arg_min(file_path, k) AS file_path, arg_min_null(modified, k) AS modified, max(k) AS files
FROM (
  SELECT held.*, modified, row_number() OVER (PARTITION BY company_id, statement_family, period
    ORDER BY modified DESC NULLS LAST, file_path) AS k
  FROM held JOIN sel USING (file_path) WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'))
GROUP BY company_id, statement_family, period
