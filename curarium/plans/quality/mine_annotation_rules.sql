-- The rules with one or two conditions that have 1% support and 95% confidence.
WITH cells AS (
    SELECT molecular_id, field, cell
    FROM registry_records UNPIVOT (cell FOR field IN (
        diagnosis, tissue, tumor_status, preservation, material, extraction_kit, assay_type, platform, read_layout,
        read_length
    ))
    WHERE cell <> ''
),
conditions (molecular_id, if_field_1, if_value_1, if_field_2, if_value_2) AS (
    SELECT molecular_id, field, cell, NULL, NULL FROM cells
    UNION ALL
    SELECT molecular_id, a.field, a.cell, b.field, b.cell FROM cells a JOIN cells b USING (molecular_id)
    WHERE a.field < b.field
),
counted AS (
    SELECT if_field_1, if_value_1, if_field_2, if_value_2, field AS then_field, cell AS then_value, count(*) AS records
    FROM conditions JOIN cells USING (molecular_id)
    WHERE field <> if_field_1 AND field IS DISTINCT FROM if_field_2
    GROUP BY ALL
)
SELECT * EXCLUDE (records),
       CAST(sum(records) OVER (PARTITION BY if_field_1, if_value_1, if_field_2, if_value_2, then_field) AS BIGINT)
           AS covered_records,
       records AS supporting_records, records / covered_records AS confidence
FROM counted
QUALIFY 100 * records >= (SELECT count(*) FROM registry_records) AND 100 * records >= 95 * covered_records
