"""DuckDB reference queries for the serving jobs that use the class means."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    LINES_CTES,
    ARCHIVE_SCALING_EXPR,
    lloyd_ctes,
    nearest,
    unscaled,
)
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_CATEGORICAL_COLS,
)

SCORED_LINES = f"""
    WITH {ARCHIVE_CTES}, {LINES_CTES},
    coded_lines AS (
        SELECT line_id, {unscaled("l", CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS)} AS raw
        FROM good_lines l
    ),
    known AS MATERIALIZED (
        SELECT line_id, {ARCHIVE_SCALING_EXPR} AS x
        FROM coded_lines, scaler WHERE list_count(raw) = len(raw)
    )
    SELECT line_id,
           CASE WHEN status <> 'ok' THEN 'malformed'
                WHEN cluster_id IS NULL THEN 'unseen_category' ELSE 'ok' END AS status,
           cluster_id, dist2
    FROM lines LEFT JOIN {nearest("known", "classes")} USING (line_id)
"""

CURRENT_ASSIGNMENTS = f"""
    WITH {FEED_CTES},
    standing AS (
        SELECT conn_id, msg_id, x FROM newest
        UNION ALL SELECT conn_id, NULL, x FROM vectors ANTI JOIN newest USING (conn_id)
    )
    SELECT conn_id, msg_id, cluster_id, dist2 FROM {nearest("standing", "classes")}
"""

REFITTED_CLASS_MEANS = f"""
    WITH RECURSIVE {FEED_CTES}, {lloyd_ctes("newest", "classes", 41, 1000)}
    SELECT cluster_id, fitted.centroid, fitted.n,
           pow(list_distance(fitted.centroid, classes.centroid), 2) AS shift2, updates
    FROM fitted JOIN classes USING (cluster_id)
"""

_NUMERIC_MEAN_EXPRS = ", ".join(f"avg({name})" for name in CONNECTION_NUMERIC_COLS)
_IMPUTED_CATEGORICAL_EXPRS = ", ".join(f"""coalesce(r.{name}, (
        SELECT {name} FROM members WHERE cluster_id = r.cluster_id
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1
    )) AS {name}""" for name in CONNECTION_CATEGORICAL_COLS)

REPAIRED_CONNECTIONS = f"""
    WITH {ARCHIVE_CTES},
    members AS MATERIALIZED {nearest("vectors", "classes")},
    typical AS (SELECT cluster_id, [{_NUMERIC_MEAN_EXPRS}] AS fills FROM members GROUP BY cluster_id),
    records AS MATERIALIZED (
        SELECT conn_id, {", ".join(CONNECTION_CATEGORICAL_COLS)}, {ARCHIVE_SCALING_EXPR} AS x,
               [{", ".join(CONNECTION_NUMERIC_COLS)}]::DOUBLE[] AS given
        FROM (
            SELECT c.*, {unscaled("c", CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS)} AS raw
            FROM net_connections c
        ), scaler
    ),
    placed AS MATERIALIZED (
        SELECT records.*, cluster_id, fills, coalesce(list_sum(
            [pow(pair[1] - pair[2], 2) FOR pair IN list_zip(x, centroid) IF isfinite(pair[1])]
        ), 0) AS dist2
        FROM records, classes JOIN typical USING (cluster_id)
        QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY dist2, cluster_id) = 1
    )
    SELECT conn_id,
           (len(x) - list_count([{", ".join(f"r.{name}" for name in CONNECTION_CATEGORICAL_COLS)}])
            - len([v FOR v IN given IF isfinite(v)]))::INT AS gaps,
           cluster_id, dist2, {_IMPUTED_CATEGORICAL_EXPRS},
           [if(isfinite(pair[1]), pair[1], pair[2]) FOR pair IN list_zip(given, fills)] AS numbers
    FROM placed r
"""
