SELECT drive_item_id, crawl_id, observed_at, change_type, file_path, etag, reason FROM (
  SELECT l.*, CASE
    WHEN drive_item_id IS NULL THEN 'null_item'
    WHEN crawl_id IS NULL OR crawl_id NOT IN (SELECT crawl_id FROM crawl_runs) THEN 'unknown_crawl'
    WHEN change_type IS NULL OR lower(trim(change_type)) NOT IN ('upsert', 'delete') THEN 'bad_change_type'
    WHEN lower(trim(change_type)) = 'upsert' AND file_path IS NULL THEN 'missing_path'
    WHEN lower(trim(change_type)) = 'upsert' AND (size IS NULL OR size < 0) THEN 'bad_size'
    WHEN (CASE WHEN regexp_full_match(l.lastModifiedDateTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)') THEN try_cast(l.lastModifiedDateTime AS TIMESTAMPTZ) END) IS NULL THEN 'bad_timestamp'
    WHEN (CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END) IS NULL THEN 'bad_etag'
  END AS reason
  FROM listing_changes l
) WHERE reason IS NOT NULL
