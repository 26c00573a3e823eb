WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END AS mod FROM inventory_files
), a AS (
  SELECT max(mod) AS as_of FROM t
), per AS (
  SELECT company_id, max(mod) AS latest_modified, count(*) AS files FROM t
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' GROUP BY company_id
)
SELECT per.* FROM per, a WHERE per.latest_modified IS NULL OR per.latest_modified < a.as_of - INTERVAL 12 MONTH
