-- Each request with its status and its new id.
WITH requests AS (
    SELECT DISTINCT request_id, nullif(redcap_data_access_group, '') AS lab, nullif(template_id, '') AS template_id,
           CASE WHEN lab IS NULL THEN 'missing_group'
                WHEN lab IN (SELECT redcap_data_access_group FROM registry_records) THEN 'allocated'
                ELSE 'unknown_group' END AS status
    FROM id_requests
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY status ORDER BY request_id) + (
        SELECT coalesce(max(CAST(molecular_id[2:] AS BIGINT)), 0)
        FROM registry_records WHERE regexp_full_match(molecular_id, 'M[0-9]{1,18}')
    ) AS number
    FROM requests
)
SELECT request_id, lab AS redcap_data_access_group, status,
       CASE WHEN status = 'allocated' THEN printf('M%08d', number) END AS molecular_id
FROM numbered
