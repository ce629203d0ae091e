-- Every series rolled up to calendar years with a completeness flag.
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
SELECT dataset, category, sub_category, year, sum(quantity) AS qty, count(quantity) AS n_quarters,
       count(DISTINCT CASE WHEN quantity IS NOT NULL AND substr(quarter, 5, 2) IN ('01', '02', '03', '04')
                           THEN substr(quarter, 5, 2) END) = 4 AS complete
FROM latest GROUP BY dataset, category, sub_category, year
