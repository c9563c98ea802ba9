-- Every change that uploads make to a cell, with the time for which it holds.
WITH sheets AS (
    SELECT DISTINCT upload_row_id, batch_id, submitted_at,
           nullif(nullif(CAST(COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at)) AS TEXT), ''), 'NA')
    FROM upload_rows
),
uploaded AS (
    FROM (SELECT molecular_id AS id, * FROM sheets)
    UNPIVOT (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, upload_row_id, batch_id, submitted_at))))
),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
changes AS (
    SELECT upload_row_id, id AS molecular_id, field_name,
           coalesce(lag(uploaded.cell) OVER (PARTITION BY id, field_name ORDER BY submitted_at, upload_row_id),
                    nullif(cells.cell, '')) AS old_value,
           uploaded.cell AS new_value, submitted_at AS valid_from
    FROM uploaded LEFT JOIN cells USING (id, field_name)
    WHERE id IS NOT NULL AND field_name <> 'molecular_id'
      AND field_name IN (SELECT column_name FROM (DESCRIBE registry_records))
    QUALIFY old_value IS DISTINCT FROM new_value
)
SELECT *, lead(valid_from) OVER (PARTITION BY molecular_id, field_name ORDER BY valid_from, upload_row_id) AS valid_to
FROM changes
