WITH s AS (
  SELECT l.*, c.finished_at, c.crawl_id IS NOT NULL AS known, CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version
  FROM listing_changes l LEFT JOIN crawl_runs c ON c.crawl_id = l.crawl_id
), t AS (
  SELECT *,
    coalesce(version < CASE WHEN drive_item_id IS NOT NULL THEN max(version) OVER (PARTITION BY drive_item_id
      ORDER BY epoch_us(observed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END, false) AS stale,
    coalesce(observed_at > finished_at, false) AS late
  FROM s
)
SELECT drive_item_id, crawl_id, observed_at, version,
  CASE WHEN late AND stale THEN 'late_and_stale' WHEN late THEN 'late' ELSE 'stale' END AS lateness
FROM t WHERE late OR stale
