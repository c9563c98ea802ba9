-- One row per transfer and tag.
SELECT transfer_id, s3_bucket, s3_prefix, s3_destination_bucket, s3_destination_prefix,
       unnest(['molecular_id', 'stage', 'workflow_id', 'attempt']) AS tag_name,
       unnest([molecular_id, stage, workflow_id, CAST(attempt AS TEXT)]) AS tag_value
FROM (SELECT DISTINCT * FROM transfer_manifest)
