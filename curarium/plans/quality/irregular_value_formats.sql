-- The formats other than the usual one in the fields that are neither categorical nor prose.
WITH cells AS (FROM registry_records UNPIVOT (cell FOR field_name IN (COLUMNS(*)))),
marked AS (
    SELECT field_name, cell,
           cell.regexp_replace('[\p{Ll}\p{Lo}\p{Lm}\p{Lt}]\pM*', 'a', 'g').regexp_replace('\p{Lu}\pM*', 'A', 'g')
               .regexp_replace('[0-9]', '9', 'g') AS layout,
           regexp_replace(regexp_replace(regexp_replace(layout, 'a+', 'a+', 'g'), 'A+', 'A+', 'g'), '9+', '9+', 'g') AS shape
    FROM cells ANTI JOIN vocab_definitions ON annotation = field_name AND value_type = 'categorical'
    WHERE cell NOT IN ('', 'NA') AND NOT suffix(field_name, '_complete')
),
shapes AS (
    SELECT field_name, mode(shape ORDER BY shape) AS usual_shape, count(*) AS filled FROM marked GROUP BY ALL
    HAVING 2 * count_if(regexp_matches(shape, '[Aa][+][^ ]? +[Aa]')) <= filled
),
layouts AS (
    SELECT field_name, layout AS usual_layout FROM marked JOIN shapes USING (field_name) WHERE shape = usual_shape
    GROUP BY field_name, shape, layout
    WINDOW field AS (PARTITION BY field_name)
    QUALIFY 2 * count(*) > sum(count(*)) OVER field AND (NOT regexp_full_match(shape, '-?9\+(\.9\+)?')
        OR 20 * sum(count_if(regexp_matches(cell, '^0[0-9]'))) OVER field >= sum(count(*)) OVER field)
)
SELECT field_name, IF(usual_layout IS NULL, shape, layout) AS value_format,
       coalesce(usual_layout, usual_shape) AS usual_format,
       count(*) AS record_count, count(*) / max(filled) AS share, min(cell) AS example
FROM marked JOIN shapes USING (field_name) LEFT JOIN layouts USING (field_name)
WHERE value_format <> usual_format
GROUP BY ALL
