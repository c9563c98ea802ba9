-- The objects that are empty or under a hundredth of the median size of their file type.
WITH objects AS (
    SELECT bucket_name, object_key, nullif(molecular_id, '') AS molecular_id, size_bytes,
           regexp_extract(object_key, '\.([^./]+(\.gz)?)$', 1) AS file_type
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
medians AS (
    SELECT file_type, CAST(list(size_bytes ORDER BY size_bytes)[count(*) // 2 + 1] AS TEXT) AS digits
    FROM objects WHERE size_bytes > 0 GROUP BY ALL
)
SELECT objects.*, CAST(rpad(left(digits, 3), CAST(length(digits) AS INT), '0') AS BIGINT) AS median_bytes
FROM objects LEFT JOIN medians USING (file_type)
WHERE size_bytes = 0 OR (size_bytes > 0 AND size_bytes / median_bytes < 0.01)
