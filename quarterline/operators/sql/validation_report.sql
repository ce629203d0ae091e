-- Row count, missing-share and label-column checks of every release.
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
, nb AS (SELECT rel.path, coalesce(count(DISTINCT q.row_num), 0) AS n_body FROM rel
         LEFT JOIN qc q ON q.path = rel.path AND q.row_num >= 6 GROUP BY rel.path),
present AS (SELECT path, col_num, count(*) AS n FROM qc WHERE row_num >= 6 GROUP BY path, col_num),
checks AS (
  SELECT path, 'row_count' AS "check", CAST(NULL AS INTEGER) AS col_num, CAST(NULL AS VARCHAR) AS "column",
         CAST(n_body AS DOUBLE) AS observed, 10.0 AS threshold, n_body >= 10 AS passed, 0 AS ord FROM nb
  UNION ALL
  SELECT h.path, 'null_fraction', CAST(h.col_num AS INTEGER), h.cell_text,
         CASE WHEN nb.n_body > 0 THEN (nb.n_body - coalesce(p.n, 0)) / nb.n_body ELSE 0.0 END, 0.1,
         (CASE WHEN nb.n_body > 0 THEN (nb.n_body - coalesce(p.n, 0)) / nb.n_body ELSE 0.0 END) <= 0.1,
         1000000 + h.col_num
  FROM qc h JOIN nb ON nb.path = h.path LEFT JOIN present p ON p.path = h.path AND p.col_num = h.col_num
  WHERE h.row_num = 5
  UNION ALL
  SELECT rel.path, 'required_columns', NULL, 'Category',
         CASE WHEN coalesce(l.cell_text = 'Column1', false) THEN 1.0 ELSE 0.0 END, 1.0,
         coalesce(l.cell_text = 'Column1', false), 9000000000
  FROM rel LEFT JOIN qc l ON l.path = rel.path AND l.row_num = 5 AND l.col_num = 1)
SELECT path, "check", col_num, "column", observed, threshold, passed,
       coalesce(ord = min(CASE WHEN NOT passed THEN ord END) OVER (PARTITION BY path), false) AS first_failure
FROM checks
