WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END AS mod FROM inventory_files WHERE file_path IS NOT NULL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY file_path) AS copies,
    row_number() OVER (PARTITION BY file_path ORDER BY mod IS NOT NULL DESC, mod DESC NULLS LAST,
      size IS NOT NULL DESC, size DESC NULLS LAST, file_name DESC NULLS LAST, company_id DESC NULLS LAST,
      content_kind DESC NULLS LAST, format DESC NULLS LAST, lastModifiedDateTime DESC NULLS LAST) AS k
  FROM t
)
SELECT file_path, file_name, company_id, content_kind, format, size, lastModifiedDateTime, copies FROM r WHERE k = 1
