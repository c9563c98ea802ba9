-- The orders that publish the objects of the released records.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records)
SELECT bucket_name AS s3_bucket, object_key AS s3_prefix, 'release-public' AS s3_destination_bucket,
       molecular_id || '/' || bucket_name || '/' || object_key AS s3_destination_prefix,
       molecular_id, nullif(stage, '') AS stage, study_id, clean.assay_type
FROM objects JOIN clean USING (molecular_id)
WHERE data_is_public = '1' AND consent_scope = 'general'
