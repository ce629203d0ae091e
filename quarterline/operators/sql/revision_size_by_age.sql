-- Mean and largest change between consecutive revisions by age in quarters.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
, steps AS (
  SELECT dataset, quarter, published_at, quantity,
         lag(quantity) OVER (PARTITION BY dataset, category, sub_category, quarter ORDER BY published_at, revision_id) AS prev
  FROM chosen)
SELECT dataset,
       CAST((year(published_at) * 4 + quarter(published_at))
            - (CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 5, 2) AS INTEGER)) AS INTEGER) AS age,
       count(*) AS n_changes, avg(abs(quantity - prev)) AS mean_abs_change, max(abs(quantity - prev)) AS max_abs_change
FROM steps WHERE quantity IS NOT NULL AND prev IS NOT NULL
GROUP BY ALL
