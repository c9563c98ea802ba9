-- The clean registry, with null in the columns that hold only nulls and zeros.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records),
names AS (SELECT column_name AS field_name, column_type, row_number() OVER () AS place FROM (DESCRIBE registry_records)),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
verdicts AS (SELECT field_name, count(*) FILTER (cell <> '0') > 0 AS stays FROM cells GROUP BY ALL),
pruned AS (SELECT id, field_name, CASE WHEN stays THEN cell END AS cell FROM cells JOIN verdicts USING (field_name))
SELECT * EXCLUDE (id),
       (SELECT coalesce(string_agg(field_name, ',' ORDER BY place), '')
        FROM verdicts JOIN names USING (field_name) WHERE NOT stays) AS dropped_columns
FROM pruned PIVOT (min(cell) FOR field_name IN (
    'molecular_id', 'redcap_data_access_group', 'subject_id', 'biospecimen_id', 'ext_biospecimen_id',
    'assay_material_id', 'submitter', 'submission_date', 'priority', 'submission_notes', 'study_id',
    'study_design', 'consent_scope', 'consent_modifier', 'sex', 'birth_region', 'diagnosis',
    'age_at_diagnosis', 'outcome', 'survival_days', 'tissue', 'tumor_status', 'collection_date',
    'preservation', 'marker', 'blast_percent', 'karyotype_note', 'material', 'extraction_kit',
    'concentration', 'assay_type', 'platform', 'read_layout', 'read_length', 'reference_build', 'run_status',
    'qc_score', 'legacy_code', 'legacy_flag', 'rechecked', 'plate_well', 'freezer_slot', 'data_is_public',
    'data_is_pilot', 'data_is_embargoed'
) GROUP BY id)
