WITH f AS (
  SELECT * FROM inventory_files
  WHERE (site_copy IN ('live', 'final')
         OR (NOT coalesce((SELECT bool_or(site_copy IN ('live', 'final')) FROM inventory_files), false)
             AND site_copy IS NOT NULL))
    AND fund IS NOT NULL AND company_id IS NOT NULL AND company_id <> '(unassigned)'
), m AS (
  SELECT content_kind, count(*) AS file_count FROM f
  WHERE coalesce(is_excel_pdf, false) AND content_kind IS NOT NULL GROUP BY content_kind
), p AS (
  SELECT *, list_position(['financial_statement', 'budget', 'model', 'board_deck', 'investor_update', 'cap_table', 'valuation', 'diligence', 'legal', 'financing', 'other'], content_kind) AS pos FROM m
)
SELECT content_kind, file_count, 100.0 * file_count / sum(file_count) OVER () AS share_pct,
  CAST(coalesce(pos, 11 + dense_rank() OVER (PARTITION BY pos IS NULL ORDER BY content_kind)) AS INTEGER) AS kind_order
FROM p
