-- Mean share of the annual mean for each quarter of the year over complete years.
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
, yrs AS (SELECT *, CAST(substr(quarter, 5, 2) AS INTEGER) AS qtr,
                 count(quantity) OVER y AS n, sum(quantity) OVER y AS ysum
          FROM latest WHERE substr(quarter, 5, 2) IN ('01', '02', '03', '04')
          WINDOW y AS (PARTITION BY dataset, category, sub_category, year))
SELECT dataset, category, sub_category, qtr, avg(quantity / (ysum / 4)) AS "index", count(DISTINCT year) AS n_years
FROM yrs WHERE n = 4 AND ysum <> 0
GROUP BY dataset, category, sub_category, qtr
