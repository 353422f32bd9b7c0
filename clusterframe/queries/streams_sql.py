"""DuckDB reference SQL for the output of the streaming jobs after all rows have arrived."""

from clusterframe.queries.inputs_sql import (
    FEED_CTES,
    POINTS_CTES,
    SCALED_MIXTURES_CTES,
    nearest,
    vector_sql,
)
from clusterframe.queries.training_sql import minibatch_ctes

MESSAGE_ASSIGNMENTS = f"""
    WITH {FEED_CTES} SELECT msg_id, conn_id, cluster_id, dist2 FROM {nearest("messages", "classes")}
"""

HOURLY_COSTS = f"""
    WITH {FEED_CTES}
    SELECT date_trunc('hour', started_at) AS hour_start, cluster_id, count(*) AS n,
           avg(dist2) AS cost, max(dist2) AS max_dist2
    FROM {nearest("messages", "classes")} WHERE started_at IS NOT NULL GROUP BY ALL
"""

LATEST_MESSAGE_MEANS = f"""
    WITH {FEED_CTES}
    SELECT cluster_id, count(x) AS n,
           if(count(x) > 0, {vector_sql("avg(x[{i}])", 41)}, NULL) AS mean_vector
    FROM classes LEFT JOIN {nearest("newest", "classes")} USING (cluster_id) GROUP BY cluster_id
"""

DAILY_MINIBATCH_FIT = f"""
    WITH RECURSIVE {POINTS_CTES},
    days AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY created_at::DATE) AS batch_no, x FROM points
    ),
    {minibatch_ctes("days")}
    SELECT cluster_id, centroid, n_seen FROM steps QUALIFY updates = max(updates) OVER ()
"""

MIXTURE_SCALERS = f"""
    WITH {SCALED_MIXTURES_CTES}
    SELECT mixture, unnest(range(15))::INT AS dim, n, unnest(means) AS mean, unnest(scales) AS scale
    FROM scalers
"""
