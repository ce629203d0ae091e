-- Revisions delivered more than once and whether the copies differ.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
SELECT revision_id, count(*) AS n_deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (dataset, category, sub_category, quarter, quantity, published_at)) > 1 AS content_differs
FROM value_revisions GROUP BY revision_id HAVING count(*) > 1
