SELECT file_path, file_name, company_id, fund, site_copy, content_kind, kind_source, format,
  is_excel_pdf, is_core_kind, size, size_mb, top_folder, webUrl, lastModifiedDateTime,
  CASE WHEN regexp_full_match(lastModifiedDateTime,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
       THEN try_cast(lastModifiedDateTime AS TIMESTAMPTZ) END AS last_modified
FROM inventory_files
