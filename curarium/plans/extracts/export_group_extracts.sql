-- The columns of each access group's extract.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records),
names AS (SELECT column_name AS field_name, column_type, row_number() OVER () AS place FROM (DESCRIBE registry_records)),
cells AS (
    FROM (SELECT redcap_data_access_group AS lab, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (lab))))
)
SELECT lab AS redcap_data_access_group, field_name,
       CAST(row_number() OVER (PARTITION BY lab ORDER BY place) AS INT) AS field_position,
       count(*) AS record_count, count(cell) AS filled_count
FROM cells JOIN names USING (field_name)
GROUP BY lab, field_name, place
HAVING bool_or(cell <> '0')
