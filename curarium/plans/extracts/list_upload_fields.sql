-- The numbered field names, followed by the access group.
SELECT CAST(row_number() OVER (ORDER BY field_order, field_name) AS INT) AS field_position, field_name
FROM field_dictionary
UNION ALL
SELECT CAST(count(*) + 1 AS INT), 'redcap_data_access_group' FROM field_dictionary
