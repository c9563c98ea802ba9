-- The fields that have several values within one entity.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT subject_id AS subject, biospecimen_id AS specimen, assay_material_id AS assayed, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (subject, specimen, assayed))))
),
levels (entity_level, field_name) AS (
    SELECT 'subject_id', field_name FROM field_dictionary WHERE form_name IN ('core_duo', 'core_patient', 'outcomes')
    UNION SELECT 'biospecimen_id', field_name FROM field_dictionary
          WHERE form_name IN ('core_specimen_acquisition', 'biomarkersleukemia')
    UNION SELECT 'biospecimen_id', 'ext_biospecimen_id'
    UNION SELECT 'assay_material_id', field_name FROM field_dictionary WHERE form_name = 'core_laboratory'
    UNION SELECT unnest(['subject_id', 'biospecimen_id', 'assay_material_id']), 'redcap_data_access_group'
),
counted AS (
    SELECT entity_level, field_name, cell, count(*) AS records,
           CASE entity_level WHEN 'subject_id' THEN subject WHEN 'biospecimen_id' THEN specimen ELSE assayed END AS entity_id
    FROM cells JOIN levels USING (field_name) GROUP BY ALL
)
SELECT entity_level, entity_id, field_name,
       CAST(sum(records) AS BIGINT) AS record_count,
       count(*) AS variant_count,
       coalesce(max(records) FILTER (cell IS NULL), 0) AS null_count,
       first(cell ORDER BY records DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(records) FILTER (cell IS NOT NULL) AS top_count
FROM counted GROUP BY entity_level, entity_id, field_name HAVING count(*) > 1
