WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END AS mod FROM inventory_files
)
SELECT company_id, strftime(mod, '%Y-%m') AS month, count(*) AS files,
  round_even(coalesce(sum(size), 0) / 1048576, 2) AS size_mb
FROM t WHERE mod IS NOT NULL GROUP BY company_id, strftime(mod, '%Y-%m')
