-- How every header cell reads as a period.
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
SELECT path, CAST(col_num AS INTEGER) AS col_num, header, quarter, provisional,
       coalesce(quarter IS NOT NULL AND col_num > min(col_num) OVER (PARTITION BY path, quarter), false) AS repeated
FROM hdr
