-- The records that equal another in everything but their id.
WITH contents AS (
    SELECT molecular_id, nullif(COLUMNS(lambda c: c <> 'molecular_id' AND NOT suffix(c, '_complete')), '')
    FROM registry_records WHERE assay_material_id <> ''
),
alike AS (SELECT * EXCLUDE (molecular_id), list(molecular_id) AS ids FROM contents GROUP BY ALL)
SELECT unnest(ids) AS molecular_id, keeper_id, set_size
FROM (SELECT ids, list_min(ids) AS keeper_id, len(ids) AS set_size FROM alike WHERE len(ids) > 1)
