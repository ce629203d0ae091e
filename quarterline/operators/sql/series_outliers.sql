-- Quarters more than three sample deviations from their series mean.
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
, stats AS (SELECT *, count(quantity) OVER s AS n, avg(quantity) OVER s AS mean, stddev_samp(quantity) OVER s AS sd
            FROM latest WHERE quantity IS NOT NULL
            WINDOW s AS (PARTITION BY dataset, category, sub_category))
SELECT dataset, category, sub_category, quarter, quantity, (quantity - mean) / sd AS z
FROM stats WHERE n >= 8 AND sd > 0 AND abs((quantity - mean) / sd) > 3
