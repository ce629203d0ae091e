-- Per address the discovery result of its latest successful fetch.
WITH p AS (
  SELECT page_id, url, fetched_at, http_status,
         regexp_replace(html, '(?s)<!--.*?(-->|$)', '<>', 'g') AS clean
  FROM pub_pages),
links AS (
  SELECT *, list_filter(list_transform(
              regexp_extract_all(clean, '(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*'')', 1),
              lambda h: h[2:length(h) - 1]), lambda h: contains(h, '.xls')) AS hrefs,
         len(list_filter(string_split_regex(clean, '<[^>]*>'),
                         lambda r: contains(lower(r), 'supply and use of crude oil'))) > 0 AS names_term
  FROM p),
decided AS (
  SELECT page_id, url, fetched_at,
         CASE WHEN http_status <> 200 THEN 'fetch_failed' WHEN NOT names_term THEN 'no_term'
              WHEN len(hrefs) = 0 THEN 'no_link' ELSE 'found' END AS status,
         hrefs[1] AS href
  FROM links),
resolved AS (
  SELECT page_id, url, fetched_at, status,
         CASE WHEN status <> 'found' THEN NULL
              WHEN starts_with(href, 'http') THEN href
              WHEN starts_with(href, '//') THEN 'https:' || href
              WHEN starts_with(href, '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)', 1) || href
              ELSE regexp_extract(url, '^(.*/)', 1) || href END AS link
  FROM decided)
SELECT url, page_id, fetched_at, status, link, CASE WHEN link IS NOT NULL THEN regexp_extract(regexp_extract(link, '[^/]*$'), '^[^?#]*') END AS file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM resolved WHERE status <> 'fetch_failed') t
WHERE rn = 1
