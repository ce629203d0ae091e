-- The value each key had as known on 2022-01-01 UTC.
WITH chosen AS (
  SELECT revision_id, dataset, category, sub_category, quarter, quantity, published_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST,
                                 published_at, dataset, category, sub_category, quarter) AS rn
    FROM value_revisions) r
  WHERE rn = 1)
SELECT dataset, category, sub_category, quarter, quantity, revision_id, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, category, sub_category, quarter
                               ORDER BY published_at DESC, revision_id DESC) AS rn
  FROM chosen WHERE received_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00') t
WHERE rn = 1
