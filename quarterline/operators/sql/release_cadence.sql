-- Number, span and median spacing of each dataset's releases.
WITH rel AS (SELECT DISTINCT path, dataset, modified_at FROM sheet_cells),
gaps AS (SELECT dataset, modified_at,
                (epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (PARTITION BY dataset ORDER BY modified_at, path)))
                / 86400000000.0 AS gap FROM rel)
SELECT dataset, count(*) AS n_releases, min(modified_at) AS first_release, max(modified_at) AS last_release,
       median(gap) AS median_gap_days
FROM gaps GROUP BY dataset
