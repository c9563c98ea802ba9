-- How completely and correctly each access group fills in each form.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT molecular_id AS id, redcap_data_access_group AS lab, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, lab))))
),
allowed AS (
    SELECT annotation AS field_name, list(coalesce(nullif(annotation_value, 'NA'), '')) AS allowed_values
    FROM vocab_definitions WHERE value_type = 'categorical' GROUP BY annotation
),
per_record AS (
    SELECT lab, form_name, id, count(*) AS fields, count(cell) AS filled,
           count(*) FILTER (NOT list_contains(allowed_values, cell)) AS undefined
    FROM cells JOIN field_dictionary USING (field_name) LEFT JOIN allowed USING (field_name)
    GROUP BY lab, form_name, id
)
SELECT lab AS redcap_data_access_group, form_name, count(*) AS record_count,
       CAST(sum(fields) AS BIGINT) AS cell_count, CAST(sum(filled) AS BIGINT) AS filled_cells,
       filled_cells / cell_count AS fill_rate, count(*) FILTER (filled = fields) AS complete_records,
       CAST(sum(undefined) AS BIGINT) AS undefined_cells
FROM per_record GROUP BY lab, form_name
