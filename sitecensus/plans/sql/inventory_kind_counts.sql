SELECT content_kind, count(*) AS file_count
FROM inventory_files
WHERE format IN ('excel', 'pdf') AND content_kind IS NOT NULL
GROUP BY content_kind
