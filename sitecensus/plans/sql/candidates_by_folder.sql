SELECT top_folder, count(*) AS file_count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, top_folder) AS INTEGER) AS rank
FROM inventory_files
WHERE format IN ('excel', 'pdf') AND content_kind IN ('financial_statement', 'budget', 'model', 'board_deck') AND top_folder IS NOT NULL
GROUP BY top_folder
