WITH d AS (
  SELECT string_split(regexp_extract(file_path, '(?s)^(.*)/', 1), '/') AS parts, company_id, size
  FROM inventory_files WHERE contains(file_path, '/')
), e AS (
  SELECT array_to_string(parts[1:i], '/') AS folder, i AS depth, company_id, size
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM d)
)
SELECT folder, CAST(depth AS INTEGER) AS depth, count(*) AS files,
  round_even(coalesce(sum(size), 0) / 1048576, 2) AS size_mb, count(DISTINCT company_id) AS companies
FROM e GROUP BY folder, depth
