-- Missing and null quarters filled by linear interpolation.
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
, pts AS (SELECT dataset, category, sub_category, quantity,
                 year * 4 + CAST(substr(quarter, 5, 2) AS INTEGER) - 1 AS qidx
          FROM latest WHERE quantity IS NOT NULL),
bounds AS (SELECT dataset, category, sub_category, min(qidx) AS lo, max(qidx) AS hi FROM pts
           GROUP BY dataset, category, sub_category),
grid AS (SELECT dataset, category, sub_category, unnest(range(lo, hi + 1)) AS qidx FROM bounds),
filled AS (
  SELECT g.dataset, g.category, g.sub_category, g.qidx, p.quantity,
    (SELECT max(b.qidx) FROM pts b WHERE b.dataset = g.dataset AND b.category = g.category
       AND b.sub_category = g.sub_category AND b.qidx <= g.qidx) AS pi,
    (SELECT min(b.qidx) FROM pts b WHERE b.dataset = g.dataset AND b.category = g.category
       AND b.sub_category = g.sub_category AND b.qidx >= g.qidx) AS ni
  FROM grid g LEFT JOIN pts p ON p.dataset = g.dataset AND p.category = g.category
    AND p.sub_category = g.sub_category AND p.qidx = g.qidx)
SELECT f.dataset, f.category, f.sub_category,
       lpad(CAST(f.qidx // 4 AS VARCHAR), 4, '0') || '0' || CAST(f.qidx % 4 + 1 AS VARCHAR) AS quarter,
       coalesce(f.quantity, a.quantity + (b.quantity - a.quantity) * (f.qidx - f.pi) / (f.ni - f.pi)) AS quantity,
       f.quantity IS NULL AS filled
FROM filled f
JOIN pts a ON a.dataset = f.dataset AND a.category = f.category AND a.sub_category = f.sub_category AND a.qidx = f.pi
JOIN pts b ON b.dataset = f.dataset AND b.category = f.category AND b.sub_category = f.sub_category AND b.qidx = f.ni
