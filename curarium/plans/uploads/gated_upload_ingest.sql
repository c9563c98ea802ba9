-- Each uploaded row's verdict at intake.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
uploaded AS (
    FROM (SELECT subject_id AS subject, * FROM sheets)
    UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (subject, upload_row_id, batch_id, submitted_at))))
),
categorical AS (
    SELECT annotation AS field_name, annotation_value AS cell FROM vocab_definitions
    WHERE value_type = 'categorical'
      AND annotation IN (SELECT column_name FROM (DESCRIBE upload_rows) WHERE column_type = 'VARCHAR')
),
undefined AS (
    FROM uploaded SEMI JOIN categorical c USING (field_name) ANTI JOIN categorical USING (field_name, cell)
),
disputed AS (
    SELECT batch_id, subject FROM uploaded
    WHERE field_name IN ('consent_scope', 'sex', 'diagnosis', 'age_at_diagnosis', 'outcome')
    GROUP BY batch_id, subject, field_name HAVING count(DISTINCT cell) > 1
)
SELECT upload_row_id, batch_id,
       CASE WHEN molecular_id IS NULL THEN 'missing_id'
            WHEN redcap_data_access_group NOT IN (SELECT coalesce(redcap_data_access_group, '') FROM registry_records)
                 AND redcap_data_access_group IS NOT NULL THEN 'unknown_group'
            WHEN upload_row_id IN (SELECT upload_row_id FROM undefined) THEN 'undefined_value'
            WHEN EXISTS (FROM disputed WHERE disputed.batch_id = sheets.batch_id AND subject = subject_id)
                 THEN 'subject_conflict'
            ELSE 'accepted' END AS verdict
FROM sheets
