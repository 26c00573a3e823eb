SELECT file_path, company_id, statement_family, list_filter(coalesce(periods, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '') AS periods_clean,
  sheet_name, unit_index, extracted_at
FROM statement_units
