-- Numbers, text markers and missing cells in every release's body.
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
, hcols AS (SELECT path, col_num FROM qc WHERE row_num = 5 AND col_num >= 2),
nb AS (SELECT path, count(DISTINCT row_num) AS n_body FROM qc WHERE row_num >= 6 GROUP BY path),
nh AS (SELECT path, count(*) AS n_cols FROM hcols GROUP BY path),
cells AS (SELECT b.path, isfinite(TRY_CAST(b.cell_text AS DOUBLE)) AS num FROM qc b
          SEMI JOIN hcols h ON h.path = b.path AND h.col_num = b.col_num WHERE b.row_num >= 6),
cnt AS (SELECT path, count(*) FILTER (WHERE coalesce(num, false)) AS n_numeric,
               count(*) FILTER (WHERE NOT coalesce(num, false)) AS n_marker FROM cells GROUP BY path)
SELECT rel.path, rel.dataset, coalesce(n_numeric, 0) AS n_numeric, coalesce(n_marker, 0) AS n_marker,
       coalesce(n_body, 0) * coalesce(n_cols, 0) - coalesce(n_numeric, 0) - coalesce(n_marker, 0) AS n_missing,
       CASE WHEN coalesce(n_body, 0) * coalesce(n_cols, 0) > 0
            THEN (coalesce(n_body, 0) * coalesce(n_cols, 0) - coalesce(n_numeric, 0) - coalesce(n_marker, 0))
                 / (coalesce(n_body, 0) * coalesce(n_cols, 0)) END AS missing_share
FROM rel LEFT JOIN nb ON nb.path = rel.path LEFT JOIN nh ON nh.path = rel.path LEFT JOIN cnt ON cnt.path = rel.path
