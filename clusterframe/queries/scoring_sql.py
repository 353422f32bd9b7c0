"""DuckDB reference queries for the scoring jobs."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    EMBEDDINGS_CTE,
    POINTS_CTES,
    SCALED_MIXTURES_CTES,
    class_means,
    nearest,
    vector_sql,
)

_START_ASSIGNMENTS = nearest("points", "start_centroids")
_FINE_ASSIGNMENTS = nearest("points", "fine_centroids")

_SNAPSHOT_CTES = f"""{POINTS_CTES},
    versions AS (
        SELECT snapshot_no, count(*)::INT AS k,
               lag(snapshot_no) OVER (ORDER BY snapshot_no) AS before
        FROM centroid_snapshots GROUP BY snapshot_no
    ),
    placed AS (SELECT point_id, x, snapshot_no FROM points, versions),
    scored AS MATERIALIZED {nearest("placed", "centroid_snapshots", by="snapshot_no")},
    costs AS (SELECT snapshot_no, avg(dist2) AS cost FROM scored GROUP BY snapshot_no)"""

ALL_DISTANCES = f"""
    WITH {POINTS_CTES}
    SELECT point_id, cluster_id, pow(list_distance(x, centroid), 2) AS dist2
    FROM points, start_centroids
"""

NEAREST_DISTANCES = (
    f"WITH {POINTS_CTES} SELECT point_id, dist2 FROM {_FINE_ASSIGNMENTS}"
)

ASSIGNMENTS = f"WITH {POINTS_CTES} SELECT point_id, mixture, cluster_id, dist2 FROM {_START_ASSIGNMENTS}"

MODEL_COST = f"""
    WITH {POINTS_CTES}
    SELECT count(*) AS n, sum(dist2) AS total_cost, avg(dist2) AS cost FROM {_START_ASSIGNMENTS}
"""

CLUSTER_SIZES = f"""
    WITH {POINTS_CTES}
    SELECT cluster_id, count(point_id) AS n
    FROM fine_centroids LEFT JOIN {_FINE_ASSIGNMENTS} USING (cluster_id) GROUP BY cluster_id
"""

CLUSTER_STATS = f"""
    WITH {POINTS_CTES}
    SELECT cluster_id, count(point_id) AS n, {vector_sql("coalesce(sum(x[{i}]), 0)", 15)} AS vector_sum,
           coalesce(sum(dist2), 0) AS total_cost
    FROM start_centroids LEFT JOIN {_START_ASSIGNMENTS} USING (cluster_id) GROUP BY cluster_id
"""

CLASS_MEANS = f"WITH {ARCHIVE_CTES} SELECT * FROM classes"

CLASS_MEANS_COST = f"""
    WITH {ARCHIVE_CTES}
    SELECT (SELECT count(*)::INT FROM classes) AS k, count(*) AS n, avg(dist2) AS true_cost
    FROM {nearest("vectors", "classes")}
"""

MEAN_EMBEDDINGS_COST = f"""
    WITH {EMBEDDINGS_CTE}, classes AS ({class_means("points", "label", 64)})
    SELECT (SELECT count(*)::INT FROM classes) AS k, count(*) AS n, avg(dist2) AS true_cost
    FROM {nearest("points", "classes")}
"""

KNOWN_CENTRES_COST = f"""
    WITH {SCALED_MIXTURES_CTES},
    members AS (SELECT * FROM scaled WHERE kind = 'point'),
    centres AS (SELECT mixture, id AS cluster_id, x AS centroid FROM scaled WHERE kind = 'centre')
    SELECT mixture, k, count(*) AS n, avg(dist2) AS true_cost
    FROM {nearest("members", "centres", by="mixture")}
    JOIN (SELECT mixture, count(*)::INT AS k FROM centres GROUP BY mixture) USING (mixture)
    GROUP BY mixture, k
"""

SNAPSHOT_COSTS = f"""
    WITH {_SNAPSHOT_CTES} SELECT snapshot_no, k, cost FROM versions LEFT JOIN costs USING (snapshot_no)
"""

CONVERGENCE_CHECKS = f"""
    WITH {_SNAPSHOT_CTES},
    moves AS (
        SELECT snapshot_no, list_zip(old.centroid, new.centroid) AS pairs,
               old.centroid IS NOT NULL AND new.centroid IS NOT NULL AS is_matched
        FROM centroid_snapshots new FULL JOIN (
            SELECT v.snapshot_no, cluster_id, centroid
            FROM versions v JOIN centroid_snapshots s ON s.snapshot_no = v.before
        ) old USING (snapshot_no, cluster_id)
    ),
    movement AS (
        SELECT snapshot_no, max(list_max([abs(p[2] - p[1]) FOR p IN pairs])) AS max_shift,
               bool_and(is_matched AND list_bool_and(
                   [abs(p[2] - p[1]) <= 1e-8 + 1e-5 * abs(p[1]) FOR p IN pairs])) AS by_movement
        FROM moves GROUP BY snapshot_no
    )
    SELECT v.snapshot_no, old.cost AS prev_cost, new.cost,
           (old.cost - new.cost) / greatest(old.cost, 1e-12) <= 1e-4 AS by_cost,
           max_shift, by_movement
    FROM versions v JOIN movement USING (snapshot_no) JOIN costs new USING (snapshot_no)
    JOIN costs old ON old.snapshot_no = v.before
"""

ASSIGNMENT_CHANGES = f"""
    WITH {_SNAPSHOT_CTES}
    SELECT v.snapshot_no, old.cluster_id AS from_cluster, new.cluster_id AS to_cluster,
           count(*) AS n
    FROM versions v JOIN scored new USING (snapshot_no)
    JOIN scored old ON old.snapshot_no = v.before AND old.point_id = new.point_id
    GROUP BY ALL
"""
