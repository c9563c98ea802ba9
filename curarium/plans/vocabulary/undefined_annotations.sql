-- The values and fields that records use but the vocabulary does not define.
WITH definitions AS (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM vocab_definitions),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
used AS (FROM clean UNPIVOT INCLUDE NULLS (annotation_value FOR annotation IN (COLUMNS(*)))),
audited AS (
    SELECT column_name AS annotation FROM (DESCRIBE registry_records)
    WHERE NOT suffix(column_name, '_complete') AND NOT prefix(column_name, 'data_is_')
),
categorical AS (FROM definitions WHERE value_type = 'categorical'),
findings AS (
    SELECT DISTINCT annotation, annotation_value
    FROM used SEMI JOIN audited USING (annotation) SEMI JOIN categorical c USING (annotation)
    ANTI JOIN categorical USING (annotation, annotation_value)
    WHERE annotation_value IS NOT NULL
    UNION ALL
    SELECT DISTINCT annotation, ''
    FROM audited ANTI JOIN categorical USING (annotation) LEFT JOIN definitions USING (annotation)
    WHERE annotation_description IS NULL
)
SELECT DISTINCT annotation, findings.annotation_value, annotation_description, category, value_type,
       '' AS value_description
FROM findings LEFT JOIN definitions USING (annotation)
