SELECT crawl_id, started_at, exported_at, status
FROM crawl_runs WHERE exported_at IS NOT NULL
ORDER BY exported_at DESC, crawl_id LIMIT 1
