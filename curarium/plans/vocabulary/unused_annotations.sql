-- The definitions whose annotation is no registry column.
WITH definitions AS (SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM vocab_definitions),
in_use AS (SELECT column_name AS annotation FROM (DESCRIBE registry_records) WHERE NOT suffix(column_name, '_complete'))
SELECT * FROM definitions ANTI JOIN in_use USING (annotation) WHERE category <> 'Bioinformatics'
