-- How often and how far each key was revised.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
SELECT dataset, category, sub_category, quarter, count(*) AS n_revisions,
       min(published_at) AS first_published, max(published_at) AS last_published,
       arg_min_null(quantity, (published_at, revision_id)) AS first_quantity,
       arg_max_null(quantity, (published_at, revision_id)) AS last_quantity,
       count(DISTINCT quantity) AS n_values
FROM chosen GROUP BY dataset, category, sub_category, quarter
