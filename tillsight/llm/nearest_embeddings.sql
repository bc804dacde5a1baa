WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        query.vec_id AS query_id,
        candidate.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query.steps, candidate.steps)]), 0)
            AS score
    FROM usable AS query
    JOIN usable AS candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
