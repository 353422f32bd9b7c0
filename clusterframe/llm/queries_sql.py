"""DuckDB reference queries that define the expected results of the exact corpus jobs."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_IS_FINITE_EMBEDDING = """
embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

# Connected components: label `nodes` with the minimum id reachable over the symmetric `links (a, b)`.
_COMPONENTS_CTE = """
reach (id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

TOP_INNER_PRODUCTS = f"""
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_IS_FINITE_EMBEDDING}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE_EMBEDDING} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER run AS phrase FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER run = 13
),
repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents
),
placed AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER run, lead(word, 2) OVER run) AS shingle
    FROM placed WINDOW run AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (
    SELECT a.id AS a, b.id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""


def _nearest_entries_sql(codebook_table: str) -> str:
    """Build a subquery for each subvector's nearest codebook `entry` and its squared `error`."""
    squared_distance = "round(pow(list_distance(part, components), 2))::BIGINT"
    return f"""(
        SELECT vec_id, label, position, part, min({squared_distance}) AS error,
               arg_min(entry, ({squared_distance}, entry)) AS entry
        FROM parts JOIN {codebook_table} USING (position) GROUP BY vec_id, label, position, part
    )"""


def _update_codebooks_sql(number: int) -> str:
    """Build the CTE for the codebooks after k-means iteration `number`."""
    return f"""
books_{number} AS MATERIALIZED (
    SELECT position, entry, coalesce(means, components) AS components
    FROM books_{number - 1} LEFT JOIN (
        SELECT position, entry, list(mean ORDER BY place) AS means
        FROM (
            SELECT position, entry, place, floor(sum(part[place]) / count(*)) AS mean
            FROM {_nearest_entries_sql(f"books_{number - 1}")}, range(1, len(part) + 1) places(place)
            GROUP BY position, entry, place
        ) GROUP BY position, entry
    ) USING (position, entry)
)"""


PRODUCT_CODES = f"""
WITH parts AS MATERIALIZED (
    SELECT vec_id, label, position, len(embedding) // 4 AS width,
           [floor(1024 * x::DOUBLE) FOR x IN embedding[position * width + 1:][:width]] AS part
    FROM embeddings, range(4) positions(position) WHERE {_IS_FINITE_EMBEDDING}
),
books_0 AS (
    SELECT position, row_number() OVER (PARTITION BY position ORDER BY vec_id) - 1 AS entry,
           part AS components
    FROM parts QUALIFY entry < 256
),{",".join(map(_update_codebooks_sql, range(1, 5)))},
coded AS (
    SELECT vec_id, label, string_agg(printf('%02x', entry), '' ORDER BY position) AS code,
           sum(error)::BIGINT AS error
    FROM {_nearest_entries_sql("books_4")} GROUP BY vec_id, label
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(array_to_string(flatten(list(components ORDER BY position, entry))::BIGINT[],
                                      ',')) FROM books_4) AS codebooks_sha256
FROM coded
"""

HARD_NEGATIVES = f"""
WITH quantised AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE label IS NOT NULL AND {_IS_FINITE_EMBEDDING}
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
           list_dot_product(a.vector, c.vector)::BIGINT AS score
    FROM quantised a JOIN quantised c ON c.vec_id != a.vec_id
    WHERE a.vec_id % 50 = 0
),
positives AS (
    SELECT * FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id, (row_number() OVER by_score)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
WINDOW by_score AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY rank <= 3
"""
