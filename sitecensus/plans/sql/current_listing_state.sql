WITH v AS (
  SELECT l.*, lower(trim(change_type)) AS chg, CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version
  FROM listing_changes l
  WHERE drive_item_id IS NOT NULL
    AND crawl_id IN (SELECT crawl_id FROM crawl_runs)
    AND lower(trim(change_type)) IN ('upsert', 'delete')
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY drive_item_id ORDER BY version DESC NULLS LAST,
      observed_at DESC NULLS LAST, chg DESC NULLS LAST, file_path DESC NULLS LAST, file_name DESC NULLS LAST,
      company_id DESC NULLS LAST, fund DESC NULLS LAST, site_copy DESC NULLS LAST, size DESC NULLS LAST,
      webUrl DESC NULLS LAST, lastModifiedDateTime DESC NULLS LAST) AS k
    FROM v) WHERE k = 1
), present AS (
  SELECT drive_item_id, file_path, file_name, company_id, fund, site_copy, size, webUrl, lastModifiedDateTime,
    version, observed_at
  FROM w WHERE chg = 'upsert' AND file_path IS NOT NULL
)
SELECT * FROM present
