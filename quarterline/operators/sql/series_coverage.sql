-- First and last quarter of each series with present, null and missing counts.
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
SELECT dataset, category, sub_category, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       count(*) AS n_quarters, count(*) - count(quantity) AS n_null,
       (max(year * 4 + CAST(substr(quarter, 5, 2) AS INTEGER)) - min(year * 4 + CAST(substr(quarter, 5, 2) AS INTEGER)) + 1)
         - count(*) AS n_missing
FROM latest GROUP BY dataset, category, sub_category
