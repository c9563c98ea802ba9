-- Every listed object with its file and its stage's summary.
WITH latest AS (
    SELECT * FROM object_listing
    WHERE regexp_full_match(bucket_name, '[A-Za-z0-9][A-Za-z0-9._-]{0,62}') AND object_key NOT IN ('', 'NA')
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
listed AS (
    SELECT bucket_name, object_key,
           bucket_name || '/core/apptags/' || bucket_name || '-'
               || coalesce(nullif(regexp_extract(object_key, '^([A-Za-z0-9][A-Za-z0-9._-]{0,62})/', 1), ''), 'misc')
               || '-listing.csv' AS file_path,
           size_bytes, nullif(nullif(COLUMNS(['molecular_id', 'stage', 'assay_type', 'workflow_id']), ''), 'NA')
    FROM latest
)
SELECT *, count(*) OVER own AS n_objects, coalesce(sum(size_bytes) OVER own, 0)::BIGINT AS total_bytes,
       count(DISTINCT molecular_id) OVER own AS n_datasets
FROM listed
WINDOW own AS (PARTITION BY file_path, stage)
