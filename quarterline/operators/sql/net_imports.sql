-- Imports total minus exports total per dataset and quarter.
WITH latest AS (
  SELECT dataset, category, sub_category, quarter, quantity, file_name, processed_date,
         CAST(substr(quarter, 1, 4) AS INTEGER) AS year
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, category, sub_category, quarter
        ORDER BY try_strptime(processed_date, '%d/%m/%Y') DESC NULLS LAST,
                 file_name DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM series_store WHERE sub_category IS NOT NULL) ranked
  WHERE rn = 1)
SELECT dataset, quarter, imports, exports, imports - exports AS net_imports
FROM (SELECT dataset, quarter,
             max(CASE WHEN category = 'Imports' THEN quantity END) AS imports,
             max(CASE WHEN category = 'Exports' THEN quantity END) AS exports
      FROM latest WHERE category IN ('Imports', 'Exports') AND sub_category = category
      GROUP BY dataset, quarter) t
