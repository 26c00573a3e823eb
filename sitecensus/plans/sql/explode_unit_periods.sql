WITH c AS (
  SELECT *, list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '') AS pc FROM statement_units
), e AS (
  SELECT * EXCLUDE (period), unnest(CASE WHEN len(pc) = 0 THEN [''] ELSE pc END) AS period FROM c
)
SELECT file_path, company_id, statement_family, unit_index, period, regexp_full_match(period, '[0-9]{4}-[0-9]{2}') AS valid_shape
FROM e
