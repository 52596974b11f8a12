"""Brute-force reference implementations of the queries in DuckDB SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS_EXPR = _WORDS_EXPR.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_IS_FINITE_EXPR = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

# Connected components. Requires `nodes(id)` and `links(id, other)`, with every edge listed in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

HIGHEST_INNER_PRODUCTS = f"""
WITH parts AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE {_IS_FINITE_EXPR}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM parts q JOIN parts c USING (axis) WHERE q.vec_id % 100 = 0 AND q.vec_id != c.vec_id GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

SHINGLE_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_LOWERCASE_WORDS_EXPR} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id,
        unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * n >= 85 * (a.size + b.size - n)),{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

WORDS_IN_REPEATED_WINDOWS = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR.format("text")} AS words FROM documents),
tokens AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS phrase FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
    FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

COSINE_DUPLICATE_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
vectors AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS x FROM embeddings
    WHERE {_IS_FINITE_EXPR} AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.id != b.id AND list_cosine_similarity(a.x, b.x) >= 0.98),{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links, component_id,
    id = component_id AS kept
FROM components"""

FILTER_ORDER_COUNTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text, {_WORDS_EXPR.format("text")} AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 200, 'A', ''),
        IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        IF(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
walked AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS alive
    FROM judged, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INT AS step,
           count(*) FILTER (alive AND NOT fails) AS kept, count(*) FILTER (alive AND fails) AS removed,
           count(*) FILTER (fails AND NOT alive) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (alive AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (alive AND fails AND toxic = 1) AS toxic_lost
    FROM walked GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
