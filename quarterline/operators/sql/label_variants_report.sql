-- Body labels that differ from the layout's label at their row.
WITH qc AS (
  SELECT DISTINCT path, dataset, row_num, col_num, cell_text
  FROM sheet_cells WHERE sheet = 'Quarter'),
lab AS (
  SELECT path, dataset, row_num - 6 AS row_id,
         regexp_replace(regexp_replace(cell_text, '[\s\x{00A0}]*\[note[\s\x{00A0}]*\d+\]', '', 'g'),
                        '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS cleaned
  FROM qc WHERE row_num >= 6 AND col_num = 1),
j AS (
  SELECT g.layout, l.row_id, f.label AS expected, l.cleaned, l.path
  FROM lab l
  LEFT JOIN dataset_registry g ON g.dataset = l.dataset
  LEFT JOIN flow_layouts f ON f.layout = g.layout AND f.row_id = l.row_id)
SELECT layout, row_id, any_value(expected) AS expected, cleaned, count(DISTINCT path) AS n_releases,
       min(path) AS example_path
FROM j WHERE expected IS NULL OR cleaned IS DISTINCT FROM expected
GROUP BY layout, row_id, cleaned
