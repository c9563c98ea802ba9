WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS same_label,
           list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positive.id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive.id ORDER BY negative.score DESC, negative.id)::INT AS rank,
       negative.id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positives AS positive JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.same_label AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
