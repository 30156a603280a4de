-- The answer prompt of each question with a nearest chunk.
WITH c AS (SELECT q.query_id, q.entity_id, v.chunk_id, v.chunk,
                  list_sum(list_transform(list_zip(q.embedding, v.embedding),
                           lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)) AS distance
           FROM questions q JOIN (SELECT DISTINCT ON (entity_id, chunk_id) * FROM chunk_vectors) v
             ON v.entity_id = q.entity_id
           WHERE q.embedding IS NOT NULL AND v.embedding IS NOT NULL AND len(v.embedding) = len(q.embedding)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, chunk_id) AS rank FROM c)
SELECT r.query_id, chr(10) || 'You are a professional medical assistant. Based only on the following context, provide a helpful and accurate answer.'
       || chr(10) || chr(10) || 'Context:' || chr(10) || r.chunk || chr(10) || chr(10) || 'User Query:' || chr(10) || q.query
       || chr(10) || chr(10) || 'Answer:' AS prompt
FROM r JOIN questions q USING (query_id) WHERE rank = 1
