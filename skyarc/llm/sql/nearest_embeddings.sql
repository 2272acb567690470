WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, unnest(embedding)::DOUBLE AS x FROM embeddings
), usable AS (
    SELECT * FROM components QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        sum(floor(1024 * query.x)::BIGINT * floor(1024 * other.x)::BIGINT)::BIGINT AS score
    FROM usable AS query
    JOIN usable AS other USING (dimension)
    WHERE query.vec_id % 100 = 0 AND query.vec_id != other.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
