WITH times AS (
  SELECT DISTINCT file_path, CASE WHEN regexp_full_match(lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END AS modified FROM inventory_files
), covered AS (
  SELECT DISTINCT company_id, file_path, unnest(periods) AS period FROM statement_units
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)'
), ends AS (
  SELECT company_id, file_path, period, (period || '-01')::DATE + INTERVAL 1 MONTH AS month_end FROM covered
  WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
), lags AS (
  SELECT company_id, period, min(epoch_us(modified) - epoch_us(month_end)) // 86400000000 AS days
  FROM ends JOIN times USING (file_path) WHERE epoch_us(modified) >= epoch_us(month_end) GROUP BY company_id, period
)
SELECT company_id, count(*) AS months, median(days) AS median_days, max(days) AS longest_days FROM lags GROUP BY company_id
