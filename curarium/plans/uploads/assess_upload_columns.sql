-- The concerns about the columns that each sheet fills in.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
uploaded AS (
    FROM (SELECT molecular_id AS id, * FROM sheets)
    UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, upload_row_id, batch_id, submitted_at))))
),
names AS (
    SELECT column_name AS field_name, column_type, CAST(row_number() OVER () AS INT) AS field_index
    FROM (DESCRIBE upload_rows) WHERE column_name NOT IN ('upload_row_id', 'batch_id', 'submitted_at')
),
concerns AS (
    SELECT *, 'unknown_field' AS concern, 'Rename the column to a field of the dictionary, or remove it.' AS suggestion
    FROM names
    WHERE field_name NOT IN ('molecular_id', 'redcap_data_access_group')
      AND field_name NOT IN (SELECT field_name FROM field_dictionary)
    UNION ALL
    SELECT *, 'boolean_type', 'Write 1 and 0 instead of true and false.' FROM names WHERE column_type = 'BOOLEAN'
    UNION ALL
    SELECT *, 'bad_name', 'Use only lower-case letters, digits and underscores, starting with a letter.'
    FROM names WHERE NOT regexp_full_match(field_name, '[a-z][a-z0-9_]*')
)
SELECT batch_id, field_name, field_index, concern, count(*) AS affected_rows, suggestion
FROM uploaded JOIN concerns USING (field_name)
GROUP BY ALL
