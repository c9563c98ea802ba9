-- The cells that filling requests select, with the value that each ends up with.
WITH clean AS (SELECT nullif(COLUMNS(*), '') FROM registry_records),
cells AS (
    FROM (SELECT molecular_id AS id, * FROM clean)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (id))))
),
requests AS (
    SELECT *, coalesce(annotation_types, ['submission', 'study']) AS wanted FROM copy_requests
    WHERE overwrite_existing IS NOT TRUE
      AND len(wanted) = len(list_filter(
          wanted, lambda t: t IN ('submission', 'study', 'subject', 'biospecimen', 'assaymaterial', 'genomics')))
),
sourced AS MATERIALIZED (
    SELECT copy_id, copy_from, copy_to AS id, s.field_name, s.cell AS offered
    FROM requests
    JOIN cells s ON s.id = copy_from
    LEFT JOIN field_dictionary f ON f.field_name = s.field_name
    WHERE s.field_name <> 'molecular_id'
      AND (s.field_name = 'redcap_data_access_group' OR field_annotation = 'id' OR list_contains(wanted, field_annotation))
),
offers AS (SELECT *, id AS molecular_id, cell AS old_value FROM sourced JOIN cells USING (id, field_name))
SELECT molecular_id, field_name, old_value,
       coalesce(old_value, first(offered ORDER BY copy_id) FILTER (offered IS NOT NULL)) AS new_value,
       first(copy_from ORDER BY copy_id) FILTER (offered IS NOT NULL AND old_value IS NULL) AS copied_from
FROM offers GROUP BY molecular_id, field_name, old_value
