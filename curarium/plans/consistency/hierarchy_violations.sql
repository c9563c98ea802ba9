-- The child ids that have more than one parent.
WITH links (child_field, child_id, parent_field, parent_id) AS (
    SELECT 'assay_material_id', assay_material_id, 'biospecimen_id', biospecimen_id FROM registry_records
    UNION ALL SELECT 'biospecimen_id', biospecimen_id, 'subject_id', subject_id FROM registry_records
    UNION ALL SELECT 'ext_biospecimen_id', ext_biospecimen_id, 'biospecimen_id', biospecimen_id FROM registry_records
),
counted AS (SELECT *, count(*) AS records FROM links WHERE child_id <> '' AND parent_id <> '' GROUP BY ALL)
SELECT child_field, child_id, parent_field, count(*) AS parent_count, CAST(sum(records) AS BIGINT) AS record_count,
       first(parent_id ORDER BY records DESC, parent_id) AS main_parent,
       CAST(sum(records) - max(records) AS BIGINT) AS stray_records
FROM counted GROUP BY child_field, child_id, parent_field HAVING count(*) > 1
