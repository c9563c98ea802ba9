-- Each destination's last complete order, checked against its source and the inventory.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
orders AS (
    FROM transfer_manifest
    WHERE molecular_id <> '' AND s3_bucket <> '' AND s3_prefix <> ''
      AND s3_destination_bucket <> '' AND s3_destination_prefix <> ''
    QUALIFY row_number() OVER (PARTITION BY s3_destination_bucket, s3_destination_prefix ORDER BY transfer_id DESC) = 1
)
SELECT s3_destination_bucket, s3_destination_prefix, transfer_id,
       CASE WHEN line_id IS NULL THEN 'not_listed'
            WHEN object_bytes IS NULL THEN 'source_missing'
            WHEN (size_bytes = octet_length(object_bytes) AND etag = md5(object_bytes)) IS NOT TRUE THEN 'content_differs'
            WHEN o.molecular_id IS DISTINCT FROM orders.molecular_id THEN 'tag_differs'
            ELSE 'verified' END AS status,
       octet_length(object_bytes) AS source_bytes, size_bytes AS listed_bytes
FROM orders
LEFT JOIN stored_objects s ON s.bucket_name = s3_bucket AND s.object_key = s3_prefix
LEFT JOIN objects o ON o.bucket_name = s3_destination_bucket AND o.object_key = s3_destination_prefix
