"""DuckDB reference SQL for three of the queries. Expects views named after the input tables."""

TOP_K_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

TOP_K_TERM_MATCHES = r"""
WITH terms AS (
    SELECT kind, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT 'document' AS kind, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
        UNION ALL
        SELECT 'item', item_id, row_number() OVER (), text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    )
), counts AS MATERIALIZED (
    SELECT kind, id, row_no, term, count(*) AS tf FROM terms GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf) AS length FROM counts WHERE kind = 'document'
), postings AS (
    SELECT id, row_no, term, tf,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        25 + 75 * sum(tf) OVER (PARTITION BY row_no) * documents // length AS relative_length
    FROM counts, corpus
    WHERE kind = 'document'
), scores AS (
    SELECT q.id AS item_id, q.row_no AS item_no, d.id AS doc_id, d.row_no,
        sum(q.tf * weight * (1000000000 * d.tf // (1000 * d.tf + 8 * relative_length)))::BIGINT AS score
    FROM counts q JOIN postings d USING (term)
    WHERE q.kind = 'item' AND d.id IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

# The columns of the quality query that do not depend on the classifier.
BASE_RULE_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS spelt
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE spelt IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, spelt) > 1
), repeat_counts AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(line_counts.n, 0) AS n_dup_lines,
    coalesce(repeat_counts.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeat_counts USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""
