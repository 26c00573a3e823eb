SELECT drive_item_id, crawl_id, file_path, file_name, extension,
  CASE WHEN extension IN ('.xlsx', '.xls', '.xlsm', '.xlsb') THEN 'excel' WHEN extension = '.pdf' THEN 'pdf' ELSE 'other' END AS format,
  extension IN ('.xlsx', '.xls', '.xlsm', '.xlsb', '.pdf') AS is_excel_pdf,
  round_even(size / 1048576, 2) AS size_mb,
  split_part(file_path, '/', 1) AS top_folder
FROM (SELECT *, CASE WHEN coalesce(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1), '') = '' THEN '(none)' ELSE lower(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1)) END AS extension FROM listing_changes)
