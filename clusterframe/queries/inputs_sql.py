"""DuckDB SQL fragments shared by the reference queries. Feature vectors are in column `x`."""

from collections.abc import Sequence

from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_CATEGORICAL_COLS,
)

COST_CONVERGED_SQL = "(old_cost - cost) / greatest(old_cost, 1e-12) <= 1e-4"


def vector_sql(template: str, dim: int) -> str:
    """Build a list expression by expanding `template` for each `{i}` from 1 to `dim`."""
    return "[" + ", ".join(template.format(i=i) for i in range(1, dim + 1)) + "]"


def is_valid(column: str, dim: int) -> str:
    """Build a predicate checking that a list column has exactly `dim` values, all finite."""
    finite_values = f"list_filter({column}, lambda v: isfinite(v))"
    return f"len({column}) = {dim} AND len({finite_values}) = {dim}"


def is_complete_sql(
    feature_cols: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    """Build a predicate checking that all features are non-null and numeric ones are finite."""
    predicates = [f"{name} IS NOT NULL" for name in categorical_cols]
    predicates += [
        f"isfinite({name}::DOUBLE)"
        for name in feature_cols
        if name not in categorical_cols
    ]
    return f"coalesce({' AND '.join(predicates)}, false)"


def nearest(points: str, centroids: str, by: str | None = None) -> str:
    """Build a subquery that adds the nearest centroid's `dist2` and `cluster_id` to `points`.

    If set, `by` is a join key: each point is compared only to centroids with the same key.
    """
    return f"""(
        SELECT * EXCLUDE (ids, distances), list_min(distances) AS dist2,
               ids[list_position(distances, list_min(distances))] AS cluster_id
        FROM (
            SELECT p.*, ids, [pow(list_distance(p.x, c), 2) FOR c IN positions] AS distances
            FROM {points} p JOIN (
                SELECT {by or "0"} AS model_key, list(cluster_id ORDER BY cluster_id) AS ids,
                       list(centroid ORDER BY cluster_id) AS positions
                FROM {centroids} GROUP BY model_key
            ) ON model_key = {by or "0"}
        )
    )"""


def unscaled(
    alias: str, feature_cols: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    """Build a record's unscaled feature vector, encoding categorical columns via `dictionary`."""
    feature_exprs = (
        (
            f"(SELECT code FROM dictionary WHERE feature = '{name}' AND category = {alias}.{name})"
            if name in categorical_cols
            else f"{alias}.{name}"
        )
        for name in feature_cols
    )
    return "[" + ", ".join(f"{expr}::DOUBLE" for expr in feature_exprs) + "]"


def moments_sql(column: str, dim: int) -> str:
    """Build the `n`, `means` and `scales` aggregate expressions for a vector column."""
    element = column + "[{i}]"
    scale = f"if(min({element}) = max({element}), 1, stddev_pop({element}))"
    return f"count(*) AS n, {vector_sql(f'avg({element})', dim)} AS means, {vector_sql(scale, dim)} AS scales"


def standardize_sql(column: str, dim: int) -> str:
    """Build an expression that standardizes a vector column using the `moments_sql` aggregates."""
    return vector_sql("(" + column + "[{i}] - means[{i}]) / scales[{i}]", dim)


def class_means(points: str, label_col: str, dim: int) -> str:
    """Build a query for the mean vector of each non-null label."""
    return f"""
        SELECT row_number() OVER (ORDER BY {label_col}) - 1 AS cluster_id, {label_col} AS label,
               count(*) AS n, {vector_sql("avg(x[{i}])", dim)} AS centroid
        FROM {points} WHERE {label_col} IS NOT NULL GROUP BY {label_col}"""


def preprocessing_ctes(
    table: str,
    feature_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
) -> str:
    """Build the `dictionary`, `scaler`, `vectors` (with `raw` and `x`) and `classes` CTEs."""
    dim = len(feature_cols)
    categories_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name} AS category FROM complete"
        for name in categorical_cols
    )
    return f"""
    complete AS (SELECT * FROM {table} WHERE {is_complete_sql(feature_cols, categorical_cols)}),
    dictionary AS MATERIALIZED (
        SELECT feature, category,
               (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code,
               count(*) AS n
        FROM ({categories_sql}) GROUP BY feature, category
    ),
    coded AS MATERIALIZED (SELECT r.*, {unscaled("r", feature_cols, categorical_cols)} AS raw FROM complete r),
    scaler AS MATERIALIZED (SELECT {moments_sql("raw", dim)} FROM coded),
    vectors AS MATERIALIZED (SELECT coded.*, {standardize_sql("raw", dim)} AS x FROM coded, scaler),
    classes AS MATERIALIZED ({class_means("vectors", label_col, dim)})"""


def lloyd_ctes(
    points: str,
    start: str,
    dim: int,
    max_iterations: int,
    stop: str = COST_CONVERGED_SQL,
    weight: str = "1",
) -> str:
    """Build the recursive CTE `steps` (a row per iteration and cluster) and its last step, `fitted`."""
    return f"""
    steps AS (
        SELECT -1 AS updates, cluster_id, centroid AS old, centroid, centroid AS next,
               0::BIGINT AS n, 0::DOUBLE AS total_weight, 0::DOUBLE AS total_cost,
               0::DOUBLE AS old_cost, 0::DOUBLE AS cost
        FROM {start}
        UNION ALL (
            WITH model AS (
                SELECT updates + 1 AS updates, cluster_id, centroid AS old, next AS centroid,
                       cost AS old_cost
                FROM steps
                WHERE updates < {max_iterations}
                  AND (updates < 1 OR NOT (SELECT bool_and({stop}) FROM steps))
            ),
            totals AS (
                SELECT cluster_id, count(*) AS n, sum({weight}) AS total_weight,
                       sum({weight} * dist2) AS total_cost,
                       {vector_sql(f"sum({weight} * x[{{i}}]) / sum({weight})", dim)} AS mean
                FROM {nearest(points, "model")} GROUP BY cluster_id
            )
            SELECT updates, cluster_id, old, centroid, if(total_weight > 0, mean, centroid),
                   coalesce(n, 0), coalesce(total_weight, 0), coalesce(total_cost, 0), old_cost,
                   sum(total_cost) OVER () / sum(total_weight) OVER ()
            FROM model LEFT JOIN totals USING (cluster_id)
        )
    ),
    fitted AS MATERIALIZED (SELECT * FROM steps QUALIFY updates = max(updates) OVER ())"""


POINTS_CTES = f"""
    points AS MATERIALIZED (
        SELECT point_id, mixture, created_at, weight, features::DOUBLE[] AS x
        FROM mixture_points WHERE {is_valid("features", 15)}
    )"""

EMBEDDINGS_CTE = f"""
    points AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS x
        FROM embeddings WHERE {is_valid("embedding", 64)}
    )"""

SCALED_MIXTURES_CTES = f"""{POINTS_CTES},
    scalers AS (SELECT mixture, {moments_sql("x", 15)} FROM points GROUP BY mixture),
    scaled AS (
        SELECT kind, id, mixture, {standardize_sql("x", 15)} AS x
        FROM (
            SELECT 'point' AS kind, point_id AS id, mixture, x FROM points
            UNION ALL SELECT 'centre', centre_id, mixture, centre::DOUBLE[] FROM mixture_centres
        ) JOIN scalers USING (mixture)
    )"""

ARCHIVE_CTES = preprocessing_ctes(
    "net_connections", CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS, "label"
)

ARCHIVE_SCALING_EXPR = standardize_sql("raw", len(CONNECTION_FEATURES))

FEED_CTES = f"""{ARCHIVE_CTES},
    feed AS MATERIALIZED (
        SELECT msg_id, received_at, conn_id, started_at, label,
               CASE WHEN NOT is_complete THEN 'incomplete'
                    WHEN list_count(raw) < len(raw) THEN 'unseen_category' ELSE 'ok' END AS status,
               if(status = 'ok', {ARCHIVE_SCALING_EXPR}, NULL) AS x
        FROM (
            SELECT m.*, {is_complete_sql(CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS)} AS is_complete,
                   {unscaled("m", CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS)} AS raw
            FROM (SELECT DISTINCT ON (msg_id) * FROM connection_feed) m
        ), scaler
    ),
    messages AS MATERIALIZED (SELECT * FROM feed WHERE status = 'ok'),
    newest AS MATERIALIZED (
        SELECT DISTINCT ON (conn_id) * FROM messages ORDER BY conn_id, received_at DESC, msg_id DESC
    )"""

_FIELD_EXPRS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(CONNECTION_FEATURES, 1)
)

LINES_CTES = rf"""
    split AS (
        SELECT line_id, line, len(fields) AS n_fields, {_FIELD_EXPRS}, fields[42] AS label
        FROM (
            SELECT DISTINCT line_id, regexp_replace(raw_line, '\r\z', '') AS line,
                   string_split(line, ',') AS fields
            FROM connection_lines
        )
    ),
    lines AS MATERIALIZED (
        SELECT *, CASE
            WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN n_fields <> 42 THEN 'field_count'
            WHEN list_bool_and(list_transform([{", ".join(CONNECTION_NUMERIC_COLS)}], lambda v:
                regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                AND coalesce(isfinite(try_cast(v AS DOUBLE)), false))) THEN 'ok'
            ELSE 'bad_number' END AS status
        FROM split
    ),
    good_lines AS MATERIALIZED (SELECT * FROM lines WHERE status = 'ok')"""
