-- Malformed ids, oddly padded ids and gaps in the sequence.
WITH ids AS (
    SELECT molecular_id,
           CASE WHEN regexp_full_match(molecular_id, 'M[0-9]{1,18}') THEN CAST(molecular_id[2:] AS BIGINT) END AS number
    FROM registry_records
),
steps AS (SELECT number, lead(number) OVER (ORDER BY number) AS next_number FROM ids WHERE number IS NOT NULL)
SELECT 'malformed' AS finding, molecular_id, number AS first_number, number AS last_number, 1 AS id_count
FROM ids WHERE number IS NULL
UNION ALL
SELECT 'nonstandard', molecular_id, number, number, count(*) OVER (PARTITION BY number)
FROM ids QUALIFY molecular_id <> printf('M%08d', number)
UNION ALL
SELECT 'gap', NULL, number + 1, next_number - 1, next_number - number - 1 FROM steps WHERE next_number > number + 1
