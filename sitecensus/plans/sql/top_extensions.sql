WITH e AS (
  SELECT CASE WHEN coalesce(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1), '') = '' THEN '(none)'
              ELSE lower(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1)) END AS extension
  FROM inventory_files
), r AS (
  SELECT extension, count(*) AS file_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, extension) AS INTEGER) AS rank
  FROM e GROUP BY extension
)
SELECT * FROM r WHERE rank <= 25
