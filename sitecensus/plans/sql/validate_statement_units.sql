SELECT file_path, company_id, statement_family, unit_index, reason FROM (
  SELECT u.*, CASE
    WHEN u.file_path IS NULL OR u.file_path NOT IN (SELECT file_path FROM inventory_files WHERE file_path IS NOT NULL) THEN 'orphan'
    WHEN company_id IS NULL THEN 'no_company'
    WHEN NOT coalesce(list_bool_or(list_transform(list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> ''),
           lambda x: regexp_full_match(x, '[0-9]{4}-(0[1-9]|1[0-2])'))), false) THEN 'no_valid_period'
    WHEN statement_family IS NULL OR statement_family NOT IN ('balance_sheet', 'income_statement', 'cash_flow',
           'shareholders_equity', 'other_financial', 'unclassified') THEN 'unknown_family'
  END AS reason
  FROM statement_units u
) WHERE reason IS NOT NULL
