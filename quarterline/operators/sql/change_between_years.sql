-- Change of production, imports and exports totals between 1999 and 2000.
WITH latest AS (
  SELECT dataset, category, sub_category, quarter, quantity, file_name, processed_date,
         CAST(substr(quarter, 1, 4) AS INTEGER) AS year
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, category, sub_category, quarter
        ORDER BY try_strptime(processed_date, '%d/%m/%Y') DESC NULLS LAST,
                 file_name DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM series_store WHERE sub_category IS NOT NULL) ranked
  WHERE rn = 1)
SELECT dataset, category, qty_from, qty_to, qty_to - qty_from AS change,
       CASE WHEN qty_from <> 0 THEN 100.0 * (qty_to - qty_from) / qty_from END AS pct_change
FROM (SELECT dataset, category,
             sum(CASE WHEN year = 1999 THEN quantity END) AS qty_from,
             sum(CASE WHEN year = 2000 THEN quantity END) AS qty_to
      FROM latest
      WHERE category IN ('Indigenous production', 'Imports', 'Exports') AND sub_category = category
        AND year IN (1999, 2000)
      GROUP BY dataset, category) t
