WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), u AS (
  SELECT * FROM statement_units WHERE file_path IN (SELECT file_path FROM f WHERE file_path IS NOT NULL)
), e AS (
  SELECT company_id, unnest(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '')) AS period FROM u
), m AS (
  SELECT strftime(d, '%Y-%m') AS period
  FROM generate_series(
    date_trunc('month', (SELECT CAST(max(extracted_at) AS DATE) FROM statement_units)) - INTERVAL 47 MONTH,
    date_trunc('month', (SELECT CAST(max(extracted_at) AS DATE) FROM statement_units)),
    INTERVAL 1 MONTH) AS g(d)
), c AS (
  SELECT DISTINCT company_id FROM e
  WHERE company_id IS NOT NULL AND company_id <> '(unassigned)' AND regexp_full_match(period, '[0-9]{4}-[0-9]{2}')
), n AS (
  SELECT company_id, period, count(*) AS unit_count FROM e WHERE period IN (SELECT period FROM m) GROUP BY company_id, period
), t AS (
  SELECT c.company_id, coalesce(sum(n.unit_count), 0) AS total FROM c LEFT JOIN n USING (company_id) GROUP BY c.company_id
), r AS (
  SELECT company_id, row_number() OVER (ORDER BY total DESC, company_id) AS company_rank FROM t
)
SELECT r.company_id, m.period, coalesce(n.unit_count, 0) AS unit_count,
  CAST(coalesce(n.unit_count, 0) > 0 AS INTEGER) AS present, CAST(r.company_rank AS INTEGER) AS company_rank
FROM r CROSS JOIN m LEFT JOIN n ON n.company_id = r.company_id AND n.period = m.period
