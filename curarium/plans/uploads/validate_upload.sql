-- Every uploaded row as text with blanks for missing values, and the names of the unknown columns.
WITH names AS (
    SELECT column_name AS field_name, column_type, CAST(row_number() OVER () AS INT) AS field_index
    FROM (DESCRIBE upload_rows) WHERE column_name NOT IN ('upload_row_id', 'batch_id', 'submitted_at')
),
spelt AS (SELECT * REPLACE (upper(CAST(is_public AS TEXT)) AS is_public) FROM upload_rows)
SELECT upload_row_id, batch_id,
       coalesce(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), 'NA'), '') AS '\0',
       (SELECT coalesce(string_agg(field_name, ',' ORDER BY field_index), '') FROM names
        WHERE field_name NOT IN ('molecular_id', 'redcap_data_access_group')
          AND field_name NOT IN (SELECT field_name FROM field_dictionary)) AS invalid_columns
FROM spelt
