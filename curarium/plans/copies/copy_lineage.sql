-- Each copied record with its parent and, unless its path runs into a ring, its root.
WITH RECURSIVE parents AS (
    SELECT copy_to AS molecular_id, arg_max(copy_from, copy_id) AS parent_id FROM copy_requests
    WHERE copy_from <> copy_to
      AND copy_from IN (SELECT molecular_id FROM registry_records)
      AND copy_to IN (SELECT molecular_id FROM registry_records)
    GROUP BY copy_to
),
descent (molecular_id, root_id, chain_length) AS (
    SELECT molecular_id, parent_id, CAST(1 AS BIGINT) FROM parents WHERE parent_id NOT IN (SELECT molecular_id FROM parents)
    UNION ALL
    SELECT parents.molecular_id, root_id, chain_length + 1 FROM descent JOIN parents ON parent_id = descent.molecular_id
)
SELECT molecular_id, parent_id, root_id, chain_length, root_id IS NULL AS reaches_ring
FROM parents LEFT JOIN descent USING (molecular_id)
