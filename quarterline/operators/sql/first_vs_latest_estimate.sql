-- First and latest non-null estimate of every quarter across releases.
WITH qc AS (
  SELECT DISTINCT path, dataset, modified_at, row_num, col_num, cell_text
  FROM sheet_cells WHERE sheet = 'Quarter'),
hdr AS (
  SELECT path, dataset, modified_at, col_num, cell_text AS header,
         CASE WHEN regexp_matches(cell_text, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 'i')
              THEN regexp_extract(cell_text, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 1, 'i') || '0' ||
                   regexp_extract(cell_text, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 2, 'i')
         END AS quarter,
         regexp_matches(cell_text, '\[provisional\]', 'i') AS provisional
  FROM qc WHERE row_num = 5 AND col_num >= 2),
rel AS (SELECT DISTINCT path, dataset, modified_at FROM qc),
cur AS (SELECT path FROM (SELECT path, row_number() OVER (PARTITION BY dataset ORDER BY modified_at DESC, path DESC) AS rn FROM rel) r WHERE rn = 1)
, periods AS (SELECT path, quarter, min(col_num) AS col_num FROM hdr WHERE quarter IS NOT NULL GROUP BY path, quarter),
labels AS (
  SELECT path, dataset, row_num, row_num - 6 AS row_id,
         regexp_replace(regexp_replace(cell_text, '[\s\x{00A0}]*\[note[\s\x{00A0}]*\d+\]', '', 'g'),
                        '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS label
  FROM qc WHERE row_num >= 6 AND col_num = 1),
rules AS (SELECT c.layout, c.row_id, p.label AS parent_label, c.member_group
          FROM flow_layouts c LEFT JOIN flow_layouts p ON p.layout = c.layout AND p.row_id = c.parent_row_id),
lab AS (
  SELECT l.path, l.dataset, l.row_num, coalesce(r.parent_label, l.label) AS Category,
         CASE WHEN r.parent_label IS NOT NULL AND r.member_group IS NOT NULL THEN r.parent_label || '_' || r.member_group
              WHEN r.parent_label IS NOT NULL THEN r.parent_label || '_' || l.label
              ELSE l.label END AS Sub_Category,
         CASE WHEN r.parent_label IS NOT NULL AND r.member_group IS NOT NULL THEN NULL ELSE l.row_num END AS row_key
  FROM labels l LEFT JOIN dataset_registry g ON g.dataset = l.dataset
  LEFT JOIN rules r ON r.layout = g.layout AND r.row_id = l.row_id
  WHERE l.label <> ''),
vals AS (SELECT path, row_num, col_num,
                CASE WHEN isfinite(TRY_CAST(cell_text AS DOUBLE)) THEN TRY_CAST(cell_text AS DOUBLE) END AS v
         FROM qc WHERE row_num >= 6),
tidy AS (
SELECT lab.path, lab.dataset, lab.Category, lab.Sub_Category, p.quarter AS Quarter, sum(vals.v) AS Quantity,
       regexp_extract(lab.path, '[^/]*$') AS FileName, strftime(current_date, '%d/%m/%Y') AS ProcessedDate
FROM lab JOIN periods p ON p.path = lab.path
LEFT JOIN vals ON vals.path = lab.path AND vals.row_num = lab.row_num AND vals.col_num = p.col_num
GROUP BY lab.path, lab.dataset, lab.Category, lab.Sub_Category, p.quarter, lab.row_key),
est AS (SELECT t.*, r.modified_at FROM tidy t JOIN rel r ON r.path = t.path WHERE t.Quantity IS NOT NULL)
SELECT dataset, Category, Sub_Category, Quarter,
       arg_min(Quantity, (modified_at, path)) AS first_value, arg_min(path, (modified_at, path)) AS first_path,
       arg_max(Quantity, (modified_at, path)) AS latest_value, arg_max(path, (modified_at, path)) AS latest_path,
       count(*) AS n_releases,
       arg_max(Quantity, (modified_at, path)) - arg_min(Quantity, (modified_at, path)) AS revision
FROM est GROUP BY dataset, Category, Sub_Category, Quarter
