-- The non-null cells of the harmonized columns that two access groups fill in.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records),
chosen AS (FROM clean WHERE redcap_data_access_group IN ('lab_birch', 'lab_cedar')),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM chosen)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id AS molecular_id, field_name, cell AS field_value
FROM cells
WHERE cell IS NOT NULL
  AND (field_name IN ('molecular_id', 'redcap_data_access_group')
       OR field_name IN (SELECT field_name FROM field_dictionary WHERE contains(form_name, 'core')))
QUALIFY bool_or(cell <> '0') OVER (PARTITION BY field_name)
