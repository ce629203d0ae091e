-- Share of each child flow in its published parent total.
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
SELECT c.dataset, c.category, c.sub_category, c.quarter, c.quantity AS qty, p.quantity AS parent_qty,
       CASE WHEN p.quantity <> 0 THEN c.quantity / p.quantity END AS share
FROM latest c LEFT JOIN latest p
  ON p.dataset = c.dataset AND p.quarter = c.quarter AND p.sub_category = c.category AND p.category = p.sub_category
WHERE c.sub_category <> c.category
