-- Cumulative year-to-date total of every series.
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
SELECT a.dataset, a.category, a.sub_category, a.quarter, a.quantity AS qty,
       (SELECT sum(b.quantity) FROM latest b
        WHERE b.dataset = a.dataset AND b.category = a.category AND b.sub_category = a.sub_category
          AND b.year = a.year AND b.quarter <= a.quarter) AS ytd_qty
FROM latest a
