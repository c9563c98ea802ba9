-- Every value of every annotation, with its number of records.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
used AS (FROM clean UNPIVOT INCLUDE NULLS (annotation_value FOR annotation IN (COLUMNS(*))))
SELECT annotation, annotation_value, count(*) AS record_count
FROM used WHERE NOT suffix(annotation, '_complete') AND NOT prefix(annotation, 'data_is_')
GROUP BY ALL
