-- The contents that several objects hold.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
)
SELECT etag, size_bytes, count(*) AS copy_count, size_bytes * (count(*) - 1) AS reclaimable_bytes,
       count(DISTINCT nullif(molecular_id, '')) AS dataset_count,
       first(bucket_name ORDER BY last_modified NULLS LAST, bucket_name, object_key) AS keeper_bucket,
       first(object_key ORDER BY last_modified NULLS LAST, bucket_name, object_key) AS keeper_key
FROM objects WHERE etag <> '' AND size_bytes >= 1
GROUP BY etag, size_bytes HAVING count(*) > 1
