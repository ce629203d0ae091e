-- Periods, size and current flag of every release.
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
, body AS (SELECT path, count(DISTINCT row_num) AS n FROM qc WHERE row_num >= 6 GROUP BY path),
per AS (SELECT path, count(DISTINCT quarter) AS n_periods, min(quarter) AS first_quarter, max(quarter) AS last_quarter
        FROM hdr GROUP BY path)
SELECT rel.path, rel.dataset, rel.modified_at, CAST(coalesce(per.n_periods, 0) AS INTEGER) AS n_periods,
       per.first_quarter, per.last_quarter, CAST(coalesce(body.n, 0) AS INTEGER) AS n_body_rows,
       rel.path IN (SELECT path FROM cur) AS is_current
FROM rel LEFT JOIN per ON per.path = rel.path LEFT JOIN body ON body.path = rel.path
