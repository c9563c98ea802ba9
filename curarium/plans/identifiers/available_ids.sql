-- The proposals whose id no record holds.
WITH proposals AS (
    SELECT proposal_id, nullif(redcap_data_access_group, '') AS redcap_data_access_group,
           coalesce(nullif(id_type, ''), 'molecular_id') AS id_type, nullif(proposed_id, '') AS proposed_id
    FROM proposed_ids
),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT redcap_data_access_group AS lab, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (lab))))
)
SELECT proposal_id, id_type, proposed_id
FROM proposals
WHERE id_type IN ('molecular_id', 'subject_id', 'biospecimen_id', 'assay_material_id')
  AND NOT EXISTS (FROM cells WHERE field_name = id_type AND cell IS NOT DISTINCT FROM proposed_id)
