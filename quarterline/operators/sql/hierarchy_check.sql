-- Whether each published total equals the sum of its child flows.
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
SELECT t.dataset, t.category, t.quarter, t.quantity AS total, c.children_sum,
       t.quantity - c.children_sum AS difference, abs(t.quantity - c.children_sum) <= 1.0 AS consistent
FROM latest t
JOIN (SELECT dataset, category, quarter, sum(quantity) AS children_sum FROM latest
      WHERE sub_category <> category GROUP BY dataset, category, quarter) c
  ON c.dataset = t.dataset AND c.category = t.category AND c.quarter = t.quarter
WHERE t.sub_category = t.category
