-- The store with its year, as rewritten into few files.
SELECT dataset, category, sub_category, quarter, quantity, file_name, processed_date,
       CASE WHEN regexp_matches(quarter, '^\d{4}') THEN CAST(substr(quarter, 1, 4) AS INTEGER) END AS year
FROM series_store
