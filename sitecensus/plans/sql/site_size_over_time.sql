WITH ends AS (
  SELECT c.crawl_id, c.site_id, coalesce(c.finished_at, (SELECT max(observed_at) FROM listing_changes l WHERE l.crawl_id = c.crawl_id)) AS ended_at
  FROM crawl_runs c
), seen AS (
  SELECT c.site_id, l.drive_item_id, l.observed_at,
    CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version,
    lower(trim(change_type)) = 'upsert' AND file_path IS NOT NULL AS present,
    greatest(coalesce(size, 0), 0) AS size
  FROM listing_changes l JOIN crawl_runs c USING (crawl_id)
  WHERE drive_item_id IS NOT NULL AND lower(trim(change_type)) IN ('upsert', 'delete')
), states AS (
  SELECT e.crawl_id, s.present, s.size
  FROM ends e JOIN seen s ON s.site_id = e.site_id AND s.observed_at <= e.ended_at
  QUALIFY row_number() OVER (PARTITION BY e.crawl_id, s.drive_item_id
    ORDER BY s.version DESC NULLS LAST, s.observed_at DESC, s.present DESC, s.size DESC) = 1
), totals AS (
  SELECT crawl_id, count(*) AS files, sum(size)::BIGINT AS size_bytes FROM states WHERE present GROUP BY crawl_id
)
SELECT crawl_id, ended_at,
  CASE WHEN ended_at IS NOT NULL THEN coalesce(files, 0) END AS files,
  CASE WHEN ended_at IS NOT NULL THEN coalesce(size_bytes, 0) END AS size_bytes
FROM ends LEFT JOIN totals USING (crawl_id)
