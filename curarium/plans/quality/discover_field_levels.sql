-- How many entities of each level are tested for each field, and how many disagree on it.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records),
cells AS (
    FROM (SELECT coalesce(molecular_id, '') AS id, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
tests AS (
    SELECT unnest(['study_id', 'subject_id', 'biospecimen_id', 'assay_material_id']) AS entity_level,
           column_name AS field_name
    FROM (DESCRIBE registry_records) WHERE column_name <> 'molecular_id' AND NOT suffix(column_name, '_complete')
),
entities AS (
    SELECT owner.field_name AS entity_level, cells.field_name, count(DISTINCT cells.cell) > 1 AS violates
    FROM cells owner JOIN cells USING (id)
    WHERE owner.field_name IN (SELECT entity_level FROM tests) AND owner.cell IS NOT NULL
    GROUP BY owner.field_name, owner.cell, cells.field_name HAVING count(cells.cell) > 1
)
SELECT entity_level, field_name, count(violates) AS tested_entities, count(*) FILTER (violates) AS violating_entities,
       (tested_entities - violating_entities) / nullif(tested_entities, 0) AS agreement
FROM tests LEFT JOIN entities USING (entity_level, field_name)
WHERE entity_level <> field_name
GROUP BY entity_level, field_name
