-- Calendar quarters without a row inside each series' coverage.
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
, idx AS (SELECT *, year * 4 + CAST(substr(quarter, 5, 2) AS INTEGER) - 1 AS qidx FROM latest),
bounds AS (SELECT dataset, category, sub_category, min(qidx) AS lo, max(qidx) AS hi FROM idx
           GROUP BY dataset, category, sub_category),
grid AS (SELECT dataset, category, sub_category, unnest(range(lo + 1, hi)) AS qidx FROM bounds WHERE hi - lo >= 2)
SELECT g.dataset, g.category, g.sub_category,
       lpad(CAST(g.qidx // 4 AS VARCHAR), 4, '0') || '0' || CAST(g.qidx % 4 + 1 AS VARCHAR) AS quarter
FROM grid g ANTI JOIN idx i
  ON i.dataset = g.dataset AND i.category = g.category AND i.sub_category = g.sub_category AND i.qidx = g.qidx
