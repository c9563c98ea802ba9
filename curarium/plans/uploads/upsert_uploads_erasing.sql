-- The uploaded records after their last rows have replaced the stored cells.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
winners AS (
    FROM sheets WHERE molecular_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY molecular_id ORDER BY submitted_at DESC, upload_row_id DESC) = 1
),
sheet_cells AS (SELECT * EXCLUDE (upload_row_id, batch_id, submitted_at) FROM winners),
uploaded AS (
    FROM (SELECT molecular_id AS id, * FROM sheet_cells)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
merged AS (
    SELECT id, field_name, nullif(cells.cell, '') AS old_value,
           CASE WHEN uploaded.id IS NULL THEN old_value
                WHEN field_name = 'redcap_data_access_group' THEN coalesce(uploaded.cell, old_value)
                ELSE uploaded.cell END AS new_value
    FROM cells FULL JOIN uploaded USING (id, field_name)
),
erasures AS (
    SELECT id, CAST(count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS INT) AS erased_cells
    FROM merged GROUP BY id
),
wide AS (
    FROM merged PIVOT (min(new_value) FOR field_name IN (
        'molecular_id', 'redcap_data_access_group', 'subject_id', 'biospecimen_id', 'ext_biospecimen_id',
        'assay_material_id', 'submitter', 'submission_date', 'priority', 'submission_notes', 'study_id',
        'study_design', 'consent_scope', 'consent_modifier', 'sex', 'birth_region', 'diagnosis',
        'age_at_diagnosis', 'outcome', 'survival_days', 'tissue', 'tumor_status', 'collection_date',
        'preservation', 'marker', 'blast_percent', 'karyotype_note', 'material', 'extraction_kit',
        'concentration', 'assay_type', 'platform', 'read_layout', 'read_length', 'reference_build', 'run_status',
        'qc_score', 'legacy_code', 'legacy_flag', 'rechecked', 'plate_well', 'freezer_slot', 'data_is_public',
        'data_is_pilot', 'data_is_embargoed', 'core_ids_complete', 'core_patient_complete',
        'core_laboratory_complete'
    ) GROUP BY id)
)
SELECT wide.* EXCLUDE (id), upload_row_id, erased_cells
FROM wide JOIN erasures USING (id) JOIN winners ON winners.molecular_id = id
