"""DuckDB reference SQL that computes the exact expected results of `queries`, written for clarity rather than scale."""

BENCHMARK_LEAKS_SQL = r"""
WITH words AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION SELECT 'item', item_id, text FROM benchmark)
), positions AS (
    SELECT side, id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM words
), shingles AS (
    SELECT DISTINCT side, id, string_agg(word, ' ') OVER five AS shingle
    FROM positions
    WINDOW five AS (PARTITION BY side, id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS shared, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'doc'
GROUP BY id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""

DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents WHERE text IS NOT NULL
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM words
), shingles AS (
    SELECT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM positions
    WINDOW five AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
    UNION
    SELECT doc_id, coalesce(array_to_string(words, ' '), '') FROM words WHERE len(words) < 5
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, min(member) AS class_id, count(*) AS class_size,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

# Covers every column of `document_scores` except those produced by the neural model.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS count FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS train_tokens, count(*) AS words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(count) AS n_known, train_tokens,
       sum(log10((coalesce(count, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
