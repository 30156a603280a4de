-- Each question's nearest chunk of its own entity.
WITH c AS (SELECT q.query_id, q.entity_id, v.chunk_id, v.chunk,
                  list_sum(list_transform(list_zip(q.embedding, v.embedding),
                           lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)) AS distance
           FROM questions q JOIN (SELECT DISTINCT ON (entity_id, chunk_id) * FROM chunk_vectors) v
             ON v.entity_id = q.entity_id
           WHERE q.embedding IS NOT NULL AND v.embedding IS NOT NULL AND len(v.embedding) = len(q.embedding)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM c)
SELECT query_id, entity_id, chunk_id, chunk, distance FROM r WHERE rank = 1
