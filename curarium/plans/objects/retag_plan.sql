-- The tags that differ from their object's record.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
matched AS (
    SELECT *, CASE WHEN molecular_id IN (SELECT nullif(molecular_id, '') FROM registry_records) THEN 'tag'
                   ELSE 'key' END AS matched_by,
           list_filter(string_split(object_key, '/'), lambda part: regexp_full_match(part, 'M[0-9]{8}'))[1] AS key_id
    FROM objects
),
tags AS (
    SELECT bucket_name, object_key, unnest(['molecular_id', 'assay_type']) AS tag_name,
           unnest([nullif(m.molecular_id, ''), nullif(m.assay_type, '')]) AS old_value,
           unnest([r.molecular_id, r.assay_type]) AS new_value, matched_by
    FROM matched m JOIN registry_records r ON r.molecular_id = if(matched_by = 'tag', m.molecular_id, key_id)
)
SELECT * FROM tags WHERE new_value <> '' AND old_value IS DISTINCT FROM new_value
