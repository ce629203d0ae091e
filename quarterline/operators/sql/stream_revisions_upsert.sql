-- The store with every key's newest published revision applied.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
, win AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, category, sub_category, quarter
                                 ORDER BY published_at DESC, revision_id DESC) AS rn FROM chosen) t WHERE rn = 1)
SELECT s.dataset, s.category, s.sub_category, s.quarter, s.quantity, s.file_name, s.processed_date,
       CAST(NULL AS BIGINT) AS revision_id
FROM series_store s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.dataset IS NOT DISTINCT FROM s.dataset
                  AND w.category IS NOT DISTINCT FROM s.category AND w.sub_category IS NOT DISTINCT FROM s.sub_category
                  AND w.quarter IS NOT DISTINCT FROM s.quarter)
UNION ALL
SELECT dataset, category, sub_category, quarter, quantity, CAST(NULL AS VARCHAR), strftime(published_at, '%d/%m/%Y'),
       revision_id
FROM win
