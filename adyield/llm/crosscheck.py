"""DuckDB reference implementations of the corpus queries expressible in SQL, using table views."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest(list_zip(w, w[2:], w[3:], w[4:], w[5:], true))::VARCHAR AS shingle
    FROM words
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles
HAVING containment >= 0.8
"""

CHAT_PERSPECTIVES = """
WITH turns AS (
    SELECT conv_id, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said,
           row_number() OVER (
               PARTITION BY conv_id
               ORDER BY turn NULLS FIRST, coalesce(role, 'unknown'), coalesce(text, '')
           ) AS place
    FROM conversations
), participants AS (
    SELECT DISTINCT conv_id, speaker AS participant FROM turns WHERE speaker <> 'system'
), rendered AS (
    SELECT t.conv_id, participant, place, (place - 1) // 1024 AS part,
           speaker = participant AS own, length(said || '<|im_end|>') AS trained,
           '<|im_start|>' || CASE WHEN speaker = participant THEN 'assistant'
                                  WHEN speaker = 'system' THEN 'system'
                                  ELSE 'user name=' || speaker END
               || chr(10) || said || '<|im_end|>' || chr(10) AS line
    FROM turns t JOIN participants p ON t.conv_id IS NOT DISTINCT FROM p.conv_id
), placed AS (
    SELECT *, sum(length(line)) OVER (PARTITION BY conv_id, participant, part ORDER BY place) - 1
                  AS stop
    FROM rendered
)
SELECT conv_id, participant, part, count(*)::INT AS n_turns,
       string_agg(line, '' ORDER BY place) AS text,
       coalesce(list({'start': (stop - trained)::INT, 'end': stop::INT} ORDER BY place)
                    FILTER (own), []) AS mask,
       coalesce(sum(trained) FILTER (own), 0)::INT AS n_trained
FROM placed
GROUP BY conv_id, participant, part
"""
