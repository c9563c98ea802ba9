-- Each column's pruning verdict and its place in the pruned table.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
names AS (SELECT column_name AS field_name, column_type, row_number() OVER () AS place FROM (DESCRIBE registry_records)),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
verdicts AS (
    SELECT field_name, place,
           CASE WHEN field_name IN ('legacy_flag', 'legacy_code') THEN 'protected'
                WHEN NOT EXISTS (FROM registry_records) THEN 'kept'
                WHEN count(cell) = 0 THEN 'all_null'
                WHEN min(cell) = max(cell) AND min(cell) IN ('0', 'n/a') THEN 'placeholder'
                ELSE 'kept' END AS verdict
    FROM names LEFT JOIN cells USING (field_name)
    GROUP BY field_name, place
)
SELECT field_name AS column_name, verdict,
       CASE WHEN verdict IN ('kept', 'protected') THEN
           CAST(row_number() OVER (PARTITION BY verdict IN ('kept', 'protected') ORDER BY verdict, place) AS INT)
       END AS output_position
FROM verdicts
