-- The distinct specimen rows, with null in the columns that hold only placeholders.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
verdicts AS (
    SELECT field_name,
           count(*) FILTER (cell NOT IN ('0', 'n/a')) > 0 OR (count(DISTINCT cell) = 2 AND count(cell) < count(*)) AS stays
    FROM cells GROUP BY field_name
),
pruned AS (SELECT id, field_name, CASE WHEN stays THEN cell END AS cell FROM cells JOIN verdicts USING (field_name))
SELECT DISTINCT * EXCLUDE (id)
FROM pruned PIVOT (min(cell) FOR field_name IN (
    'subject_id', 'biospecimen_id', 'tissue', 'preservation', 'karyotype_note', 'legacy_flag', 'rechecked',
    'plate_well', 'freezer_slot'
) GROUP BY id)
