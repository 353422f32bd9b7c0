"""DuckDB reference queries for the inspection jobs that have exact results."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    POINTS_CTES,
    lloyd_ctes,
    nearest,
)
from clusterframe.sources.schemas import CONNECTION_FEATURES, CONNECTION_NUMERIC_COLS

_ASSIGNED = nearest("vectors", "classes")

LABEL_COUNTS = f"""
    WITH RECURSIVE {ARCHIVE_CTES}, {lloyd_ctes("vectors", "classes", 41, 1000)}
    SELECT cluster_id, label, count(*) AS n,
           n / sum(n) OVER (PARTITION BY cluster_id) AS cluster_share,
           n / sum(n) OVER (PARTITION BY label) AS label_share
    FROM {nearest("vectors", "fitted")} GROUP BY cluster_id, label
"""

CLUSTER_PROFILES = f"""
    WITH {ARCHIVE_CTES}
    SELECT cluster_id, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) AS lowest, max(value) AS highest
    FROM (
        SELECT cluster_id, unnest({list(CONNECTION_NUMERIC_COLS)}) AS feature,
               unnest([{", ".join(CONNECTION_NUMERIC_COLS)}]::DOUBLE[]) AS value
        FROM {_ASSIGNED}
    ) GROUP BY cluster_id, feature
"""

CLUSTER_EXEMPLARS = f"""
    WITH {ARCHIVE_CTES},
    patterns AS (
        SELECT cluster_id, min(conn_id) AS conn_id, count(*) AS copies, min(dist2) AS dist2
        FROM {_ASSIGNED} GROUP BY cluster_id, {", ".join(CONNECTION_FEATURES)}
    )
    SELECT cluster_id,
           (row_number() OVER (PARTITION BY cluster_id ORDER BY dist2, conn_id))::INT AS place,
           conn_id, copies, dist2
    FROM patterns QUALIFY place <= 5
"""

FARTHEST_RECORDS = f"""
    WITH {ARCHIVE_CTES}
    SELECT (row_number() OVER (ORDER BY dist2 DESC, conn_id))::INT AS place,
           conn_id, host_id, label, cluster_id, dist2
    FROM {_ASSIGNED} QUALIFY place <= 100
"""

# Use the pairwise definition to independently verify the job's closed-form computation.
SILHOUETTES = f"""
    WITH {POINTS_CTES}, assigned AS MATERIALIZED {nearest("points", "start_centroids")},
    to_clusters AS (
        SELECT p.point_id, p.cluster_id, q.cluster_id AS other,
               avg(pow(list_distance(p.x, q.x), 2)) FILTER (p.point_id <> q.point_id) AS mean_dist2
        FROM assigned p, assigned q GROUP BY ALL
    ),
    per_point AS (
        SELECT cluster_id, min(mean_dist2) FILTER (other = cluster_id) AS a,
               min(mean_dist2) FILTER (other <> cluster_id) AS b
        FROM to_clusters GROUP BY point_id, cluster_id
    )
    SELECT cluster_id, count(*) AS n,
           avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM per_point GROUP BY cluster_id
"""

CLUSTER_DRIFT = f"""
    WITH {FEED_CTES},
    figures AS (
        SELECT is_feed, cluster_id, count(*) AS n, n / sum(n) OVER (PARTITION BY is_feed) AS share,
               avg(dist2) AS cost
        FROM (
            SELECT false AS is_feed, cluster_id, dist2 FROM {_ASSIGNED}
            UNION ALL SELECT true, cluster_id, dist2 FROM {nearest("messages", "classes")}
        ) GROUP BY is_feed, cluster_id
    )
    SELECT cluster_id,
           coalesce(a.n, 0) AS archive_n, coalesce(a.share, 0) AS archive_share,
           a.cost AS archive_cost,
           coalesce(f.n, 0) AS feed_n, coalesce(f.share, 0) AS feed_share,
           f.cost AS feed_cost
    FROM classes
    LEFT JOIN (FROM figures WHERE NOT is_feed) a USING (cluster_id)
    LEFT JOIN (FROM figures WHERE is_feed) f USING (cluster_id)
"""
