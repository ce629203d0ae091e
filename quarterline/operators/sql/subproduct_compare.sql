-- Crude oil and NGLs against feedstocks production by year, 1999-2003.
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
SELECT dataset, year, qty_a, qty_b, qty_a - qty_b AS difference
FROM (SELECT dataset, year,
             sum(CASE WHEN sub_category = 'Indigenous production_Crude Oil & NGLs' THEN quantity END) AS qty_a,
             sum(CASE WHEN sub_category = 'Indigenous production_Feedstocks' THEN quantity END) AS qty_b
      FROM latest
      WHERE sub_category IN ('Indigenous production_Crude Oil & NGLs', 'Indigenous production_Feedstocks')
        AND year BETWEEN 1999 AND 2003
      GROUP BY dataset, year) t
