-- The uploaded rows of assay materials with more than one variant within their sheet.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id,
           nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), '')
    FROM upload_rows
),
cells AS (FROM sheets UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (upload_row_id, batch_id))))),
compared AS (
    SELECT field_name FROM field_dictionary
    WHERE form_name IN ('core_entry_ids', 'core_ids', 'core_laboratory')
      AND field_name NOT IN ('molecular_id', 'subject_id', 'biospecimen_id', 'ext_biospecimen_id')
),
variants AS (
    SELECT upload_row_id, list(cell ORDER BY field_name) AS cells
    FROM cells WHERE field_name IN (FROM compared) GROUP BY upload_row_id
)
SELECT upload_row_id, batch_id, molecular_id, subject_id, biospecimen_id, ext_biospecimen_id, assay_material_id,
       material, extraction_kit,
       count(DISTINCT cells) OVER (PARTITION BY batch_id, assay_material_id) AS variant_count
FROM sheets JOIN variants USING (upload_row_id)
QUALIFY variant_count > 1
