"""Reference DuckDB SQL for the queries that can be expressed in SQL. Tests compare query results against it."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM split WHERE is_item)
    WHERE len(words) > 0
), passages AS (
    SELECT row, start, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS start
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)
    )
), hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT row, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (phrase))
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row)
WHERE NOT is_item
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id,
        list_dot_product(queries.weights, vectors.weights)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) AS queries
    JOIN vectors ON vectors.vec_id <> queries.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
