-- Every object with its record's annotations.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records)
SELECT bucket_name, object_key, size_bytes, nullif(o.molecular_id, '') AS molecular_id, nullif(stage, '') AS stage,
       CASE WHEN coalesce(o.molecular_id, '') = '' THEN 'untagged'
            WHEN r.molecular_id IS NULL THEN 'orphan' ELSE 'linked' END AS link_status,
       redcap_data_access_group, study_id, subject_id, biospecimen_id, diagnosis, tissue, r.assay_type
FROM objects o LEFT JOIN clean r ON r.molecular_id = o.molecular_id
