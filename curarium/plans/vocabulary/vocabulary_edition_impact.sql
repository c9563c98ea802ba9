-- The values that only one edition allows, and how widely they are used.
WITH described AS (
    SELECT entry ->> 'annotation' AS annotation, entry ->> 'value_type' AS value_type
    FROM (SELECT unnest(json_extract(file_text, '$[*]')) AS entry FROM vocab_documents WHERE file_name = 'annotations.json')
),
listed AS (
    SELECT entry ->> 'annotation' AS annotation, entry ->> 'annotation_value' AS annotation_value
    FROM (SELECT unnest(json_extract(file_text, '$[*]')) AS entry FROM vocab_documents WHERE file_name = 'values.json')
),
old_edition AS (SELECT annotation, annotation_value FROM vocab_definitions WHERE value_type = 'categorical'),
new_edition AS (FROM listed WHERE annotation IN (SELECT annotation FROM described WHERE value_type = 'categorical')),
changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM new_edition EXCEPT FROM old_edition)
    UNION ALL SELECT *, 'removed' FROM (FROM old_edition EXCEPT FROM new_edition)
),
cells AS (
    FROM (SELECT nullif(redcap_data_access_group, '') AS lab, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (lab))))
)
SELECT changes.*, count(cell) AS record_count, count(DISTINCT lab) AS group_count
FROM changes LEFT JOIN cells ON field_name = annotation AND cell = annotation_value
WHERE annotation NOT IN ('', 'NA') AND annotation_value NOT IN ('', 'NA')
GROUP BY ALL
