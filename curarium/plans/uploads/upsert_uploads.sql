-- The registry after every cell has taken its last filled-in uploaded value.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
uploaded AS (
    FROM (SELECT molecular_id AS id, * FROM sheets)
    UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, upload_row_id, batch_id, submitted_at))))
),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
latest AS (
    SELECT id, field_name, last(cell ORDER BY submitted_at, upload_row_id) AS new_cell
    FROM uploaded
    WHERE id IS NOT NULL AND field_name IN (SELECT column_name FROM (DESCRIBE registry_records))
    GROUP BY id, field_name
),
merged AS (
    SELECT id, field_name, nullif(cell, '') AS old_value, coalesce(new_cell, old_value) AS new_value
    FROM cells FULL JOIN latest USING (id, field_name)
),
statuses AS (
    SELECT id, CASE WHEN id NOT IN (SELECT molecular_id FROM registry_records) THEN 'inserted'
                    WHEN bool_or(new_value IS DISTINCT FROM old_value) THEN 'updated'
                    ELSE 'unchanged' END AS row_status
    FROM merged GROUP BY id
),
wide AS (
    FROM merged PIVOT (min(new_value) FOR field_name IN (
        'redcap_data_access_group', 'subject_id', 'biospecimen_id', 'ext_biospecimen_id', 'assay_material_id',
        'submitter', 'submission_date', 'priority', 'submission_notes', 'study_id', 'study_design',
        'consent_scope', 'consent_modifier', 'sex', 'birth_region', 'diagnosis', 'age_at_diagnosis', 'outcome',
        'survival_days', 'tissue', 'tumor_status', 'collection_date', 'preservation', 'marker', 'blast_percent',
        'karyotype_note', 'material', 'extraction_kit', 'concentration', 'assay_type', 'platform', 'read_layout',
        'read_length', 'reference_build', 'run_status', 'qc_score', 'legacy_code', 'legacy_flag', 'rechecked',
        'plate_well', 'freezer_slot', 'data_is_public', 'data_is_pilot', 'data_is_embargoed',
        'core_ids_complete', 'core_patient_complete', 'core_laboratory_complete'
    ) GROUP BY id)
)
SELECT id AS molecular_id, * EXCLUDE (id) FROM wide JOIN statuses USING (id)
