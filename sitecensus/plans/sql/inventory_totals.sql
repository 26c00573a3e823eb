SELECT count(*) AS all_files,
  round_even(coalesce(sum(size), 0) / 1048576, 2) AS all_size_mb,
  count(*) FILTER (WHERE format IN ('excel', 'pdf')) AS excel_pdf,
  count(*) FILTER (WHERE format = 'excel') AS excel,
  count(*) FILTER (WHERE format = 'pdf') AS pdf,
  round_even(coalesce(sum(size) FILTER (WHERE format IN ('excel', 'pdf')), 0) / 1048576, 2) AS excel_pdf_size_mb
FROM inventory_files
