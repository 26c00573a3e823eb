SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, count(*) AS rows,
  count(DISTINCT drive_item_id) AS items,
  count(*) FILTER (WHERE lower(trim(change_type)) = 'delete') AS deletes
FROM listing_changes
GROUP BY 1
