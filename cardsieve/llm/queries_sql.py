"""The queries that SQL can state, independently and in DuckDB's dialect. The tests compare the two."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) asked JOIN vectors other ON asked.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

QUALITY_RESULTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed
), counted AS (
    SELECT *, len(passage) = 8 AND count(*) OVER (PARTITION BY row_no, passage) > 1 AS starts_repeat,
           count(*) OVER (PARTITION BY row_no, word) AS uses
    FROM passages
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS in_repeat
    FROM counted
), by_text AS (
    SELECT row_no, sum(length(word)) AS chars, count(*) FILTER (in_repeat) AS repeated, max(uses) AS commonest,
           count(*) FILTER (regexp_matches(word, '[A-Z]') AND NOT regexp_matches(word, '[a-z]')) AS capitals,
           count(*) FILTER (NOT regexp_matches(word, '\pL')) AS letterless
    FROM covered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 10 * commonest <= 3 * n_words
           AND 2 * capitals <= n_words AND 10 * letterless <= 3 * n_words AS kept
FROM texts LEFT JOIN by_text USING (row_no)
"""
