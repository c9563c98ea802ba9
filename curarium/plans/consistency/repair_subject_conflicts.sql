-- The cells that differ from their subject's majority value.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT molecular_id AS id, redcap_data_access_group AS lab, subject_id AS subject, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, lab, subject))))
),
agreed AS (
    SELECT lab, subject, field_name, cell AS new_value, count(*) AS votes
    FROM cells JOIN field_dictionary USING (field_name)
    WHERE form_name IN ('core_duo', 'core_patient', 'outcomes') AND field_name <> 'molecular_id' AND cell IS NOT NULL
    GROUP BY lab, subject, field_name, cell
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY lab, subject, field_name)
)
SELECT id AS molecular_id, subject AS subject_id, field_name, cell AS old_value, new_value, votes
FROM cells JOIN agreed USING (lab, subject, field_name)
WHERE cell IS DISTINCT FROM new_value
