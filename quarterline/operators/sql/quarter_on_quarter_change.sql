-- Change of every series from the previous calendar quarter.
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
, idx AS (SELECT *, year * 4 + CAST(substr(quarter, 5, 2) AS INTEGER) - 1 AS qidx FROM latest)
SELECT a.dataset, a.category, a.sub_category, a.quarter, a.quantity AS qty, b.quantity AS prev_qty,
       a.quantity - b.quantity AS change,
       CASE WHEN b.quantity <> 0 THEN 100.0 * (a.quantity - b.quantity) / b.quantity END AS pct_change
FROM idx a LEFT JOIN idx b
  ON a.dataset = b.dataset AND a.category = b.category AND a.sub_category = b.sub_category AND b.qidx = a.qidx - 1
