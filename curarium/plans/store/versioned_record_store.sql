-- Each copy order's record in the version in force when it was queued, worked out cell by cell.
WITH uploads AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(submitted_at))) AS month,
           dense_rank() OVER (ORDER BY date_trunc('month', make_timestamp(epoch_us(submitted_at)))) AS version
    FROM upload_rows
),
fields AS (SELECT column_name AS field, row_number() OVER () AS place FROM (DESCRIBE registry_records)),
named AS (SELECT * REPLACE (age_at_diagnosis::TEXT AS age_at_diagnosis) FROM uploads WHERE molecular_id NOT IN ('', 'NA')),
writes AS (
    SELECT molecular_id, 0 AS version, field, value
    FROM (UNPIVOT registry_records ON COLUMNS(* EXCLUDE molecular_id) INTO NAME field VALUE value)
    WHERE value <> ''
    UNION ALL
    SELECT molecular_id, version, field, arg_max(value, (submitted_at, upload_row_id))
    FROM (
        UNPIVOT named
        ON COLUMNS(* EXCLUDE (upload_row_id, batch_id, submitted_at, molecular_id, is_public, month, version))
        INTO NAME field VALUE value
    )
    WHERE value NOT IN ('', 'NA') AND field IN (SELECT field FROM fields)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM writes QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY molecular_id, field ORDER BY version)
    UNION ALL
    SELECT molecular_id, min(version), 'molecular_id', molecular_id
    FROM (SELECT molecular_id, 0 AS version FROM registry_records UNION ALL SELECT molecular_id, version FROM named)
    GROUP BY molecular_id
),
orders AS (
    SELECT DISTINCT transfer_id, molecular_id, (
        SELECT coalesce(max(version), 0)::INT FROM uploads
        WHERE month < date_trunc('month', make_timestamp(epoch_us(queued_at)))
    ) AS registry_version
    FROM transfer_manifest
),
cells AS (
    SELECT transfer_id, field, place, arg_max(value, version) AS final,
           max(version) FILTER (version <= registry_version) AS written,
           arg_max(value, version) FILTER (version <= registry_version) AS earlier
    FROM orders JOIN changes USING (molecular_id) JOIN fields USING (field)
    GROUP BY ALL
),
records AS (
    SELECT transfer_id, max(written)::INT AS record_version,
           max(earlier) FILTER (field = 'subject_id') AS subject_id,
           max(earlier) FILTER (field = 'consent_scope') AS consent_scope,
           max(earlier) FILTER (field = 'assay_type') AS assay_type,
           coalesce(string_agg(field, ',' ORDER BY place) FILTER (earlier IS DISTINCT FROM final), '') AS changed_fields
    FROM cells GROUP BY transfer_id HAVING max(written) IS NOT NULL
)
SELECT * FROM orders LEFT JOIN records USING (transfer_id)
