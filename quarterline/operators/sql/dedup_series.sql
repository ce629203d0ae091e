-- One row per stored key, preferring the most recent load.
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
SELECT dataset, category, sub_category, quarter, quantity, file_name, processed_date FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dataset, category, sub_category, quarter
      ORDER BY try_strptime(processed_date, '%d/%m/%Y') DESC NULLS LAST,
               file_name DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
  FROM series_store) ranked
WHERE rn = 1
