WITH r AS (
  SELECT crawl_id, resumed_from FROM crawl_runs WHERE resumed_from IS NOT NULL
), s AS (
  SELECT DISTINCT r.crawl_id, l.drive_item_id, l.etag
  FROM r JOIN listing_changes l ON l.crawl_id = r.resumed_from WHERE l.drive_item_id IS NOT NULL
), a AS (
  SELECT DISTINCT crawl_id, drive_item_id, etag FROM listing_changes
), st AS (
  SELECT crawl_id, count(DISTINCT drive_item_id) AS n FROM s GROUP BY crawl_id
), rd AS (
  SELECT s.crawl_id, count(DISTINCT s.drive_item_id) AS n
  FROM s JOIN a ON a.crawl_id = s.crawl_id AND a.drive_item_id = s.drive_item_id AND a.etag = s.etag
  GROUP BY s.crawl_id
)
SELECT r.crawl_id, r.resumed_from, coalesce(st.n, 0) AS stopped_items, coalesce(rd.n, 0) AS redelivered,
  coalesce(st.n, 0) - coalesce(rd.n, 0) AS missing
FROM r LEFT JOIN st ON st.crawl_id = r.crawl_id LEFT JOIN rd ON rd.crawl_id = r.crawl_id
