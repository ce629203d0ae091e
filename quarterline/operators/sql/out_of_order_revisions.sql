-- Revisions received after a newer publication of the same key had arrived.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
SELECT r.revision_id, r.dataset, r.category, r.sub_category, r.quarter, r.published_at, r.received_at,
       count(*) AS newer_count
FROM chosen r JOIN chosen s
  ON s.dataset = r.dataset AND s.category = r.category AND s.sub_category = r.sub_category AND s.quarter = r.quarter
 AND s.published_at > r.published_at AND s.received_at <= r.received_at
GROUP BY ALL
