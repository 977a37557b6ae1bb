WITH usable AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_sum([p[1] * p[2] FOR p IN list_zip(asked.weights, other.weights)]) AS product
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER best AS INTEGER) AS rank, vec_id,
       CAST(coalesce(product, 0) AS BIGINT) AS score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY coalesce(product, 0) DESC, vec_id)
QUALIFY rank <= 10
