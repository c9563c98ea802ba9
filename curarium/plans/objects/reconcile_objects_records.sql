-- Every stored or tagged record id with the totals of its objects.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
tagged AS (SELECT nullif(molecular_id, '') AS molecular_id, line_id, stage, size_bytes FROM objects),
totals AS (
    SELECT molecular_id, min(nullif(redcap_data_access_group, '')) AS lab, count(r.molecular_id) > 0 AS is_stored,
           count(line_id) AS object_count, count(*) FILTER (stage = 'raw') AS raw_count,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
    FROM tagged FULL JOIN registry_records r USING (molecular_id)
    GROUP BY 1
)
SELECT molecular_id, lab AS redcap_data_access_group,
       CASE WHEN molecular_id IS NULL THEN 'untagged' WHEN NOT is_stored THEN 'no_record'
            WHEN object_count = 0 THEN 'no_objects' WHEN raw_count = 0 THEN 'no_raw_data' ELSE 'complete' END AS status,
       object_count, raw_count, total_bytes
FROM totals
