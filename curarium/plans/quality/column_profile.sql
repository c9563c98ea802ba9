-- Counts of each column's missing values, placeholders and distinct values.
WITH cells AS (
    FROM (SELECT molecular_id AS id, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name, count(id) AS row_count, count(id) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(*) FILTER (cell = '0') AS zero_count,
       count(*) FILTER (cell = 'NA') AS na_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       CAST(max(length(cell)) AS INT) AS max_length,
       count(*) FILTER (cell NOT IN ('', '0')) > 0 AS informative
FROM (DESCRIBE registry_records) LEFT JOIN cells ON field_name = column_name
GROUP BY column_name
