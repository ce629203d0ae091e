-- Yearly production total 1999-2003 and its change from the previous year.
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
, yearly AS (
  SELECT dataset, year, sum(quantity) AS qty FROM latest
  WHERE category = 'Indigenous production' AND sub_category = category AND year BETWEEN 1999 AND 2003
  GROUP BY dataset, year)
SELECT a.dataset, a.year, a.qty, b.qty AS prev_qty, a.qty - b.qty AS change,
       CASE WHEN b.qty <> 0 THEN 100.0 * (a.qty - b.qty) / b.qty END AS pct_change
FROM yearly a LEFT JOIN yearly b ON a.dataset = b.dataset AND b.year = a.year - 1
