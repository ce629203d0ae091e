-- Rank of each published top-level total within its dataset and year.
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
SELECT dataset, year, category, qty,
       CAST(rank() OVER (PARTITION BY dataset, year ORDER BY qty DESC) AS INTEGER) AS rank
FROM (SELECT dataset, year, category, sum(quantity) AS qty FROM latest
      WHERE sub_category = category GROUP BY dataset, year, category) t
WHERE qty IS NOT NULL
