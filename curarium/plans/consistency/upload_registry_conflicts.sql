-- The uploaded values that are not among the values stored for their entity.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
uploaded AS (
    FROM (SELECT subject_id AS subject, biospecimen_id AS specimen, assay_material_id AS assayed, * FROM sheets)
    UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (subject, specimen, assayed, upload_row_id, batch_id, submitted_at))))
),
clean AS (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM registry_records),
cells AS (
    FROM (SELECT subject_id AS subject, biospecimen_id AS specimen, assay_material_id AS assayed, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (subject, specimen, assayed))))
),
levels (entity_level, field_name) AS (
    SELECT 'subject_id', unnest(['consent_scope', 'sex', 'diagnosis', 'age_at_diagnosis', 'outcome'])
    UNION ALL SELECT 'biospecimen_id', unnest(['ext_biospecimen_id', 'tissue', 'collection_date', 'marker'])
    UNION ALL SELECT 'assay_material_id', unnest(['material', 'extraction_kit'])
),
claims AS (
    SELECT upload_row_id, entity_level, field_name, cell AS uploaded_value,
           CASE entity_level WHEN 'subject_id' THEN subject WHEN 'biospecimen_id' THEN specimen ELSE assayed END AS entity_id
    FROM uploaded JOIN levels USING (field_name)
),
held AS (
    SELECT field_name, list(DISTINCT cell) AS stored_values,
           CASE entity_level WHEN 'subject_id' THEN subject WHEN 'biospecimen_id' THEN specimen ELSE assayed END AS entity_id
    FROM cells JOIN levels USING (field_name) WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT upload_row_id, entity_level, entity_id, field_name, uploaded_value,
       list_min(stored_values) AS stored_value, len(stored_values) AS stored_variants
FROM claims JOIN held USING (entity_id, field_name)
WHERE NOT list_contains(stored_values, uploaded_value)
