"""Brute-force DuckDB SQL reference implementations of selected corpus jobs, used by the tests."""


def _build_components_cte(nodes_table: str, edges_table: str) -> str:
    """Build a recursive CTE pairing each node ``id`` with every ``reached`` node. Edges must be bidirectional."""
    return f"""reach(id, reached) AS (
        SELECT id, id FROM {nodes_table}
        UNION SELECT reach.id, other FROM reach JOIN {edges_table} ON one = reached)"""


NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    shingles AS (
        SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
        FROM words WINDOW onwards AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
    sizes AS (SELECT id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
    common AS (
        SELECT a.id AS one, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM common JOIN sizes a ON a.id = one JOIN sizes b ON b.id = other
        WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)),
    {_build_components_cte("texts", "links")}
    SELECT id AS doc_id, n AS n_shingles, min(reached) AS component_id, id = min(reached) AS kept
    FROM reach JOIN sizes USING (id) GROUP BY id, n"""

EMBEDDING_COMPONENTS = f"""
    WITH RECURSIVE vectors AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM vectors
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0),
    links AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id != b.id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END),
    {_build_components_cte("vectors", "links")}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links,
           min(reached) AS component_id, id = min(reached) AS kept
    FROM reach GROUP BY id"""
