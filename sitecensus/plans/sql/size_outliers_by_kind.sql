WITH k AS (
  SELECT file_path, content_kind, size, ln(size) AS l FROM inventory_files
  WHERE coalesce(is_excel_pdf, false) AND content_kind IS NOT NULL AND size > 0
), m AS (
  SELECT content_kind, median(l) AS m FROM k GROUP BY content_kind
), d AS (
  SELECT k.*, m.m, abs(k.l - m.m) AS dev FROM k JOIN m USING (content_kind)
), mad AS (
  SELECT content_kind, median(dev) AS mad FROM d GROUP BY content_kind
), z AS (
  SELECT d.file_path, d.content_kind, d.size, (d.l - d.m) / (1.4826 * mad.mad) AS robust_z
  FROM d JOIN mad USING (content_kind) WHERE mad.mad <> 0
)
SELECT * FROM z WHERE abs(robust_z) > 3.5
