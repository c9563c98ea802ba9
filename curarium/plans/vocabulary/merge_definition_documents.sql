-- The full join of the two vocabulary documents, ranked.
WITH described AS (
    SELECT entry ->> 'annotation' AS annotation, entry ->> 'annotation_description' AS annotation_description,
           entry ->> 'category' AS category, entry ->> 'value_type' AS value_type
    FROM (SELECT unnest(json_extract(file_text, '$[*]')) AS entry FROM vocab_documents WHERE file_name = 'annotations.json')
),
listed AS (
    SELECT entry ->> 'annotation' AS annotation, entry ->> 'annotation_value' AS annotation_value,
           entry ->> 'value_description' AS value_description, entry ->> 'bio_scale' AS bio_scale,
           entry ->> 'central_dogma' AS central_dogma, entry ->> 'genome_scale' AS genome_scale,
           entry ->> 'disease_specific' AS disease_specific
    FROM (SELECT unnest(json_extract(file_text, '$[*]')) AS entry FROM vocab_documents WHERE file_name = 'values.json')
),
merged AS (
    SELECT coalesce(d.annotation, l.annotation) AS annotation, d.* EXCLUDE (annotation), l.* EXCLUDE (annotation)
    FROM described d FULL JOIN listed l ON d.annotation IS NOT DISTINCT FROM l.annotation
)
SELECT *, rank() OVER (ORDER BY category NULLS LAST, annotation NULLS LAST, annotation_value NULLS LAST) AS sort_rank
FROM merged
