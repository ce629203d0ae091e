-- Fetch volume, distinct addresses and failure share per host.
SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/:]*)', 1)) END AS host,
       count(*) AS n_fetches, count(*) FILTER (WHERE http_status = 200) AS n_ok, count(DISTINCT url) AS n_urls,
       (count(*) - count(*) FILTER (WHERE http_status = 200)) / count(*) AS failed_share, max(fetched_at) AS last_fetch
FROM pub_pages GROUP BY 1
