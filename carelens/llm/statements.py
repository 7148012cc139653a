"""Brute-force DuckDB reference queries used to verify query results in tests."""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.b, other FROM reached JOIN links ON links.a = vec_id WHERE other < links.b
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
), placed AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, unnest(range(len(list))) AS place
    FROM words
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text
    ) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b, shared = x.n AND shared = y.n AS is_copy
    FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.b, other FROM reached JOIN links ON links.a = doc_id WHERE other < links.b
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_copy), doc_id) AS class_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# Delimiters add 14 characters per turn. Escaping replaces each backslash, `###`, `</turn>` and
# (in roles only) colon with two characters.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS all_text,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss_text,
           sum(14 + length(regexp_replace(role, '\\|###|</turn>|:', '..', 'g'))
                  + length(regexp_replace(text, '\\|###|</turn>', '..', 'g'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(all_text) AS turns_sha256, length(loss_text) AS loss_chars,
       sha256(loss_text) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""
