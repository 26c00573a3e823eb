WITH v AS (
  SELECT l.*, lower(trim(change_type)) AS chg, CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version
  FROM listing_changes l
  WHERE drive_item_id IS NOT NULL
    AND crawl_id IN (SELECT crawl_id FROM crawl_runs)
    AND lower(trim(change_type)) IN ('upsert', 'delete')
), p AS (
  SELECT drive_item_id, version, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
    max(CASE WHEN chg = 'delete' THEN 1 ELSE 0 END) AS deleted,
    max({'t': observed_at, 'p': file_path}) FILTER (WHERE file_path IS NOT NULL) AS lp
  FROM v GROUP BY drive_item_id, version
)
SELECT drive_item_id, version, CASE WHEN deleted = 1 THEN 'delete' ELSE 'upsert' END AS change_type,
  lp.p AS file_path, first_seen, last_seen, first_seen AS valid_from,
  lead(first_seen) OVER (PARTITION BY drive_item_id ORDER BY version NULLS FIRST) AS valid_to,
  version = max(version) OVER (PARTITION BY drive_item_id) AND deleted = 0 AS is_current
FROM p
