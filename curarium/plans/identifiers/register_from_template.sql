-- The non-null cells of the records that are registered from templates.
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
),
accepted AS (SELECT *, printf('M%08d', number) AS molecular_id FROM numbered WHERE status = 'allocated'),
cells AS (
    FROM (SELECT molecular_id AS template_id, * FROM registry_records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (template_id))))
)
SELECT request_id, molecular_id, 'redcap_data_access_group' AS field_name, lab AS field_value FROM accepted
UNION ALL
SELECT request_id, molecular_id, field_name, cell
FROM accepted JOIN cells USING (template_id) JOIN field_dictionary USING (field_name)
WHERE field_annotation IN ('id', 'submission', 'study') AND cell <> ''
  AND field_name NOT IN ('molecular_id', 'redcap_data_access_group')
