"""DuckDB reference SQL for the training jobs that do not use random sampling."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    COST_CONVERGED_SQL,
    EMBEDDINGS_CTE,
    POINTS_CTES,
    lloyd_ctes,
    nearest,
    preprocessing_ctes,
    vector_sql,
)

_CENTROIDS_CONVERGED = "list_bool_and([abs(p[2] - p[1]) <= 1e-8 + 1e-5 * abs(p[1]) FOR p IN list_zip(old, centroid)])"
_WEIGHT_EXPR = "if(isfinite(weight) AND weight > 0, weight, 0)"
_LINE_ITEM_FEATURES = [
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_linestatus",
]


def minibatch_ctes(batches_table: str) -> str:
    """Build the recursive CTE `steps`, which applies mini-batch updates.

    `batches_table` has the columns (batch_no, x), with batch numbers starting at 1.
    """
    delta_sql = "coalesce((mean[{i}] - centroid[{i}]) / sqrt(n_seen + n + 1), 0)"
    updated_centroid_sql = vector_sql("centroid[{i}] + " + delta_sql, 15)
    return f"""
    steps AS (
        SELECT 0 AS updates, cluster_id, centroid, 0::BIGINT AS n_seen FROM start_centroids
        UNION ALL (
            WITH batch AS (
                SELECT x FROM {batches_table} WHERE batch_no = (SELECT max(updates) + 1 FROM steps)
            ),
            totals AS (
                SELECT cluster_id, count(*) AS n, {vector_sql("avg(x[{i}])", 15)} AS mean
                FROM {nearest("batch", "steps")} GROUP BY cluster_id
            )
            SELECT updates + 1, cluster_id, {updated_centroid_sql}, n_seen + coalesce(n, 0)
            FROM steps LEFT JOIN totals USING (cluster_id) WHERE EXISTS (FROM batch)
        )
    )"""


ONE_LLOYD_UPDATE = f"""
    WITH RECURSIVE {POINTS_CTES}, {lloyd_ctes("points", "start_centroids", 15, 0)}
    SELECT cluster_id, n, next AS centroid FROM fitted
"""

LLOYD_FIT = f"""
    WITH RECURSIVE {POINTS_CTES}, {lloyd_ctes("points", "start_centroids", 15, 1000)}
    SELECT cluster_id, centroid, n, updates, cost,
           if({COST_CONVERGED_SQL}, 'cost', 'budget') AS stop_reason
    FROM fitted
"""

LLOYD_FIT_UNTIL_CONVERGED = f"""
    WITH RECURSIVE {ARCHIVE_CTES}, {lloyd_ctes("vectors", "classes", 41, 1000, _CENTROIDS_CONVERGED)}
    SELECT cluster_id, centroid, n, updates, cost FROM fitted
"""

LLOYD_COSTS = f"""
    WITH RECURSIVE {POINTS_CTES}, {lloyd_ctes("points", "start_centroids", 15, 10, "false")}
    SELECT updates AS iteration, max(cost) AS cost FROM steps WHERE updates >= 0 GROUP BY updates
"""

LLOYD_MODELS = f"""
    WITH RECURSIVE {POINTS_CTES}, {lloyd_ctes("points", "start_centroids", 15, 9, "false")}
    SELECT updates + 1 AS iteration, cluster_id, next AS centroid, n FROM steps WHERE updates >= 0
"""

WEIGHTED_LLOYD_FIT = f"""
    WITH RECURSIVE {POINTS_CTES}, {lloyd_ctes("points", "start_centroids", 15, 10, weight=_WEIGHT_EXPR)}
    SELECT cluster_id, centroid, total_weight, updates, cost FROM fitted
"""

FULL_BATCH_FIT = f"""
    WITH RECURSIVE {POINTS_CTES},
    batches AS (SELECT range AS batch_no, range AS updates, x FROM points, range(1, 51)),
    {minibatch_ctes("batches")},
    trailing_means AS (
        SELECT updates, cluster_id, {vector_sql("avg(centroid[{i}]) OVER last_four", 15)} AS centroid
        FROM steps WINDOW last_four AS (PARTITION BY cluster_id ORDER BY updates ROWS 3 PRECEDING)
    ),
    costs AS (
        SELECT updates, avg(dist2) AS cost
        FROM {nearest("batches", "steps", by="updates")} GROUP BY updates
    ),
    trailing_costs AS (
        SELECT updates, avg(dist2) AS old_cost
        FROM {nearest("batches", "trailing_means", by="updates")} GROUP BY updates
    ),
    last_update AS (
        SELECT updates, cost FROM costs JOIN trailing_costs USING (updates)
        WHERE updates = 50
           OR (updates >= 5 AND (old_cost - cost) / greatest(old_cost, 1e-12) <= 0.01)
        ORDER BY updates LIMIT 1
    )
    SELECT cluster_id, centroid, n_seen, steps.updates, cost
    FROM steps JOIN last_update USING (updates)
"""

EMBEDDING_CLUSTERS = f"""
    WITH RECURSIVE {EMBEDDINGS_CTE},
    seeds AS (
        SELECT row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, x AS centroid
        FROM points QUALIFY cluster_id < 10
    ),
    {lloyd_ctes("points", "seeds", 64, 3, "false")}
    SELECT cluster_id, n, total_cost / nullif(n, 0) AS mean_dist2 FROM fitted
"""

LINE_ITEM_CLUSTERS = f"""
    WITH RECURSIVE {preprocessing_ctes("lineitem", _LINE_ITEM_FEATURES, ["l_linestatus"], "l_returnflag")},
    {lloyd_ctes("vectors", "classes", 5, 10)}
    SELECT cluster_id, centroid, n, updates, cost FROM fitted
"""
