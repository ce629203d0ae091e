-- Every layout row with its depth, root and label path from the root.
WITH RECURSIVE walk AS (
  SELECT layout, row_id, label, 0 AS depth, row_id AS root_row_id, label AS root_label, label AS path,
         parent_row_id AS up
  FROM flow_layouts
  UNION ALL
  SELECT w.layout, w.row_id, w.label, w.depth + 1, p.row_id, p.label, p.label || ' > ' || w.path, p.parent_row_id
  FROM walk w JOIN flow_layouts p ON p.layout = w.layout AND p.row_id = w.up)
SELECT layout, row_id, label, CAST(depth AS INTEGER) AS depth, root_row_id, root_label, path
FROM walk WHERE up IS NULL
