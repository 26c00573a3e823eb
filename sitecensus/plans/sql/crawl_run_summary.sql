WITH s AS (
  SELECT l.*, c.finished_at, c.crawl_id IS NOT NULL AS known, CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version
  FROM listing_changes l LEFT JOIN crawl_runs c ON c.crawl_id = l.crawl_id
), t AS (
  SELECT *,
    coalesce(version < CASE WHEN drive_item_id IS NOT NULL THEN max(version) OVER (PARTITION BY drive_item_id
      ORDER BY epoch_us(observed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END, false) AS stale,
    coalesce(observed_at > finished_at, false) AS late
  FROM s
), d AS (
  SELECT crawl_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listing_changes) GROUP BY crawl_id
), a AS (
  SELECT crawl_id, count(*) AS rows, count(DISTINCT drive_item_id) AS items,
    count(*) FILTER (WHERE lower(trim(change_type)) = 'delete') AS deletes,
    count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE stale) AS stale_rows
  FROM t GROUP BY crawl_id
)
SELECT c.crawl_id, c.status, coalesce(a.rows, 0) AS rows, coalesce(a.items, 0) AS items,
  coalesce(a.deletes, 0) AS deletes, coalesce(a.rows - d.distinct_rows, 0) AS repeated_rows,
  coalesce(a.late_rows, 0) AS late_rows, coalesce(a.stale_rows, 0) AS stale_rows
FROM crawl_runs c LEFT JOIN a ON a.crawl_id = c.crawl_id LEFT JOIN d ON d.crawl_id = c.crawl_id
