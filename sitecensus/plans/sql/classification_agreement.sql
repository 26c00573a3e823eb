WITH r AS (
  SELECT * FROM kind_rules WHERE coalesce(active, false)
), cf AS (
  SELECT row_number() OVER () AS rid, * FROM inventory_files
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
)
SELECT content_kind, rule_kind, count(*) AS files, coalesce(content_kind = rule_kind, false) AS agrees
FROM cl GROUP BY content_kind, rule_kind
