-- The study and genomics cells of the records that the manifest names.
WITH wanted AS (FROM registry_records WHERE molecular_id IN (SELECT molecular_id FROM transfer_manifest)),
cells AS (
    FROM (SELECT molecular_id AS id, redcap_data_access_group AS lab, * FROM wanted)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, lab))))
)
SELECT id AS molecular_id, nullif(lab, '') AS redcap_data_access_group, field_name, nullif(cell, '') AS field_value
FROM cells JOIN field_dictionary USING (field_name)
WHERE field_annotation IN ('study', 'genomics')
