-- The stored records' read files, paired by their keys.
WITH objects AS (
    FROM object_listing
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY listed_at DESC, line_id DESC) = 1
),
clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
pairs AS (
    SELECT molecular_id, bucket_name, object_key[:-13] AS key_stem,
           min('s3://' || bucket_name || '/' || object_key) FILTER (suffix(object_key, '_R1.fastq.gz')) AS read1_uri,
           min('s3://' || bucket_name || '/' || object_key) FILTER (suffix(object_key, '_R2.fastq.gz')) AS read2_uri,
           count(*) = 2 AS is_paired, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
    FROM objects WHERE suffix(object_key, '_R1.fastq.gz') OR suffix(object_key, '_R2.fastq.gz')
    GROUP BY ALL
)
SELECT pairs.*, subject_id, biospecimen_id, assay_type, reference_build FROM pairs JOIN clean USING (molecular_id)
