-- One access group's records with every annotation column.
WITH clean AS (SELECT nullif(COLUMNS(lambda c: NOT suffix(lower(c), '_complete')), '') FROM registry_records)
SELECT * FROM clean WHERE redcap_data_access_group = 'lab_alder'
