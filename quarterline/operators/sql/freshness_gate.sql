-- Whether each dataset's current release holds a quarter newer than the last one seen.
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
, latest AS (SELECT path, quarter AS latest_quarter, header AS latest_header FROM (
    SELECT path, quarter, header, row_number() OVER (PARTITION BY path ORDER BY quarter DESC, col_num) AS rn
    FROM hdr WHERE quarter IS NOT NULL AND path IN (SELECT path FROM cur)) x WHERE rn = 1),
seen AS (SELECT dataset,
    CASE WHEN regexp_matches(last_quarter, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 'i')
         THEN regexp_extract(last_quarter, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 1, 'i') || '0' ||
              regexp_extract(last_quarter, '^[\s\x{00A0}_]*(\d{4})[\s\x{00A0}_]+([1-4])(st|nd|rd|th)([\s\x{00A0}_\[]|$)', 2, 'i')
         WHEN regexp_matches(last_quarter, '^\d{4}0[1-4]$') THEN last_quarter END AS seen_quarter
    FROM dataset_registry)
SELECT rel.dataset, rel.path, l.latest_quarter, l.latest_header, s.seen_quarter,
       CASE WHEN l.latest_quarter IS NULL THEN false
            ELSE s.seen_quarter IS NULL OR l.latest_quarter > s.seen_quarter END AS is_new,
       CASE WHEN l.latest_quarter IS NULL THEN s.seen_quarter
            ELSE greatest(l.latest_quarter, coalesce(s.seen_quarter, l.latest_quarter)) END AS next_seen
FROM rel JOIN cur ON cur.path = rel.path
LEFT JOIN latest l ON l.path = rel.path LEFT JOIN seen s ON s.dataset = rel.dataset
