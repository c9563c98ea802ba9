-- The records of assay materials with more than one variant.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records),
cells AS (
    FROM (SELECT molecular_id AS id, assay_material_id AS entity, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id, entity))))
),
compared AS (
    SELECT field_name FROM field_dictionary
    WHERE form_name IN ('core_entry_ids', 'core_ids', 'core_laboratory')
      AND field_name NOT IN ('molecular_id', 'subject_id', 'biospecimen_id', 'ext_biospecimen_id')
),
variants AS (
    SELECT id, entity, list(cell ORDER BY field_name) AS cells
    FROM cells WHERE field_name = 'redcap_data_access_group' OR field_name IN (FROM compared)
    GROUP BY id, entity
),
counts AS (SELECT entity, count(DISTINCT cells) AS variant_count FROM variants GROUP BY entity)
SELECT molecular_id, redcap_data_access_group, subject_id, biospecimen_id, ext_biospecimen_id,
       assay_material_id, material, extraction_kit, concentration, variant_count
FROM clean JOIN counts ON assay_material_id IS NOT DISTINCT FROM entity
WHERE variant_count > 1
