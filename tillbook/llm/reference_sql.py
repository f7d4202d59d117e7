"""Brute-force DuckDB reference implementations of selected corpus queries."""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS parts
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_inner_product(q.parts, c.parts) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 200, 'A', ''),
        IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, substr(filter_order, step, 1) AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS is_left
    FROM judged, orders, generate_series(1, 5) AS numbers(step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, letter,
           count(*) FILTER (is_left AND NOT fails) AS kept,
           count(*) FILTER (is_left AND fails) AS removed,
           count(*) FILTER (fails AND NOT is_left) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (is_left AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (is_left AND fails AND toxic = 1) AS toxic_lost
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (letter),
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley, letter AS "filter"
FROM counted
"""
