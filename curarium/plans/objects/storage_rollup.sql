-- Objects, bytes and datasets by access group, study and stage, with subtotals.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
owned AS (
    SELECT redcap_data_access_group, study_id, nullif(stage, '') AS stage, size_bytes, nullif(molecular_id, '') AS tag
    FROM objects LEFT JOIN clean USING (molecular_id)
)
SELECT CAST(3 - grouping(redcap_data_access_group) - grouping(study_id) - grouping(stage) AS INT) AS detail_level,
       redcap_data_access_group, study_id, stage, count(*) AS object_count,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes, count(DISTINCT tag) AS dataset_count
FROM owned GROUP BY ROLLUP (redcap_data_access_group, study_id, stage) HAVING count(*) > 0
