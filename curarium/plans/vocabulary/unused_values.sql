-- The allowed values that no record holds.
WITH definitions AS (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM vocab_definitions),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
used AS (FROM clean UNPIVOT INCLUDE NULLS (annotation_value FOR annotation IN (COLUMNS(*))))
SELECT annotation, annotation_value, count(*) AS definition_rows
FROM definitions ANTI JOIN used USING (annotation, annotation_value)
WHERE value_type = 'categorical' AND annotation_value IS NOT NULL
  AND annotation IN (SELECT column_name FROM (DESCRIBE registry_records))
GROUP BY ALL
