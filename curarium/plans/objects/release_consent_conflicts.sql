-- The released records whose subject has, on some record, a consent that does not read as the general one.
WITH scale(restriction, place) AS (VALUES ('general', 0), ('health', 1), ('disease', 2), ('withdrawn', 3)),
doubts AS (
    SELECT subject_id, arg_max(restriction, place) AS restriction, count(place) AS restricted_records,
           count(*) - count(place) AS unreadable_records
    FROM registry_records LEFT JOIN scale ON levenshtein(lower(trim(consent_scope)), restriction) <= 2
    WHERE subject_id NOT IN ('', 'NA') AND consent_scope NOT IN ('', 'NA') AND place IS DISTINCT FROM 0
    GROUP BY subject_id
)
SELECT molecular_id, nullif(redcap_data_access_group, '') AS redcap_data_access_group, doubts.*,
       CASE WHEN restriction IS NULL THEN 'unreadable' WHEN restriction = 'withdrawn' THEN 'withdrawn'
            ELSE 'narrower' END AS status
FROM registry_records JOIN doubts USING (subject_id)
WHERE data_is_public = '1' AND consent_scope = 'general'
