WITH v AS (
  SELECT l.*, lower(trim(change_type)) AS chg, CASE WHEN regexp_extract(etag, ',([0-9]+)[^,]*$', 1) <> '' THEN try_cast(regexp_extract(etag, ',([0-9]+)[^,]*$', 1) AS INTEGER) END AS version
  FROM listing_changes l
  WHERE drive_item_id IS NOT NULL
    AND crawl_id IN (SELECT crawl_id FROM crawl_runs)
    AND lower(trim(change_type)) IN ('upsert', 'delete')
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY drive_item_id ORDER BY version DESC NULLS LAST,
      observed_at DESC NULLS LAST, chg DESC NULLS LAST, file_path DESC NULLS LAST, file_name DESC NULLS LAST,
      company_id DESC NULLS LAST, fund DESC NULLS LAST, site_copy DESC NULLS LAST, size DESC NULLS LAST,
      webUrl DESC NULLS LAST, lastModifiedDateTime DESC NULLS LAST) AS k
    FROM v) WHERE k = 1
), present AS (
  SELECT drive_item_id, file_path, file_name, company_id, fund, site_copy, size, webUrl, lastModifiedDateTime,
    version, observed_at
  FROM w WHERE chg = 'upsert' AND file_path IS NOT NULL
), r AS (
  SELECT * FROM kind_rules WHERE coalesce(active, false)
), cf AS (
  SELECT row_number() OVER () AS rid, * FROM present
), nm AS (
  SELECT cf.rid, r.content_kind, r.rule_id,
    row_number() OVER (PARTITION BY cf.rid ORDER BY r.priority, r.rule_id) AS k
  FROM cf JOIN r ON r.applies_to = 'name' AND regexp_matches(cf.file_name, r.pattern, 'i')
), pm AS (
  SELECT cf.rid, r.content_kind, r.rule_id,
    row_number() OVER (PARTITION BY cf.rid ORDER BY r.priority, r.rule_id) AS k
  FROM cf JOIN r ON r.applies_to = 'path'
    AND regexp_matches('/' || regexp_extract(cf.file_path, '(?s)^(.*)/', 1), r.pattern, 'i')
), cl AS (
  SELECT cf.*,
    coalesce(nm.content_kind, pm.content_kind, 'other') AS rule_kind,
    CASE WHEN nm.rid IS NOT NULL THEN 'filename' WHEN pm.rid IS NOT NULL THEN 'path' ELSE 'none' END AS rule_source,
    CAST(coalesce(nm.rule_id, pm.rule_id) AS BIGINT) AS matched_rule
  FROM cf
  LEFT JOIN nm ON nm.rid = cf.rid AND nm.k = 1
  LEFT JOIN pm ON pm.rid = cf.rid AND pm.k = 1
), built AS (
  SELECT drive_item_id, file_path, file_name, company_id, fund, site_copy, rule_kind AS content_kind,
    rule_source AS kind_source, extension,
    CASE WHEN extension IN ('.xlsx', '.xls', '.xlsm', '.xlsb') THEN 'excel' WHEN extension = '.pdf' THEN 'pdf' ELSE 'other' END AS format,
    extension IN ('.xlsx', '.xls', '.xlsm', '.xlsb', '.pdf') AS is_excel_pdf,
    rule_kind IN ('financial_statement', 'budget', 'model', 'board_deck', 'investor_update', 'cap_table') AS is_core_kind,
    size, round_even(size / 1048576, 2) AS size_mb, split_part(file_path, '/', 1) AS top_folder,
    webUrl, lastModifiedDateTime
  FROM (SELECT *, CASE WHEN coalesce(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1), '') = '' THEN '(none)' ELSE lower(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1)) END AS extension FROM cl)
)
SELECT * FROM built
