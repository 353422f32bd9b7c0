"""DuckDB reference queries for the preparation jobs."""

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    EMBEDDINGS_CTE,
    FEED_CTES,
    LINES_CTES,
    SCALED_MIXTURES_CTES,
    is_valid,
    moments_sql,
    standardize_sql,
)
from clusterframe.sources.schemas import CONNECTION_FEATURES, CONNECTION_NUMERIC_COLS

PARSED_LINES = rf"""
    WITH {LINES_CTES}
    SELECT line_id, status, protocol_type, service, flag,
           [{", ".join(CONNECTION_NUMERIC_COLS)}]::DOUBLE[] AS numbers,
           nullif(regexp_replace(label, '\.\z', ''), '') AS label
    FROM good_lines
    UNION ALL BY NAME SELECT line_id, status FROM lines WHERE status <> 'ok'
"""

STANDARDIZED_CONNECTIONS = (
    f"WITH {ARCHIVE_CTES} SELECT conn_id, label, x AS features FROM vectors"
)

UNSCALED_CONNECTIONS = (
    f"WITH {ARCHIVE_CTES} SELECT conn_id, label, raw AS features FROM coded"
)

STANDARDIZED_MIXTURES = f"""
    WITH {SCALED_MIXTURES_CTES} SELECT kind, id, mixture, x AS features FROM scaled
"""

CATEGORY_DICTIONARY = f"WITH {ARCHIVE_CTES} SELECT * FROM dictionary"

ENCODED_CUSTOMERS = """
    SELECT c_custkey,
           if(c_name IS NULL, NULL, dense_rank() OVER (ORDER BY c_name) - 1)::INT AS c_name,
           if(c_mktsegment IS NULL, NULL, dense_rank() OVER (ORDER BY c_mktsegment) - 1)::INT
               AS c_mktsegment
    FROM customer
"""

ENCODED_ENDPOINTS = """
    WITH codes AS (
        SELECT name, (row_number() OVER (ORDER BY name) - 1)::INT AS endpoint
        FROM (SELECT DISTINCT host_id || ':' || service AS name FROM net_connections)
        WHERE name IS NOT NULL
    )
    SELECT DISTINCT msg_id, conn_id, endpoint
    FROM connection_feed LEFT JOIN codes ON name = host_id || ':' || service
"""

STANDARDIZED_EMBEDDINGS = f"""
    WITH {EMBEDDINGS_CTE}, scaler AS (SELECT {moments_sql("x", 64)} FROM points)
    SELECT vec_id, {standardize_sql("x", 64)} AS features FROM points, scaler
"""

FEATURE_SCALER = f"""
    WITH {ARCHIVE_CTES}
    SELECT unnest(range(len(means)))::INT AS dim, unnest({list(CONNECTION_FEATURES)}) AS feature,
           n, unnest(means) AS mean, unnest(scales) AS scale
    FROM scaler
"""

STANDARDIZED_FEED = (
    f"WITH {FEED_CTES} SELECT msg_id, conn_id, status, x AS features FROM feed"
)

REJECTED_VECTORS = f"""
    SELECT point_id,
           CASE WHEN features IS NULL THEN 'null_vector'
                WHEN len(features) <> 15 THEN 'wrong_length'
                WHEN list_count(features) < 15 THEN 'null_element'
                ELSE 'not_finite' END AS reason,
           len(features)::INT AS n_values
    FROM mixture_points WHERE NOT coalesce({is_valid("features", 15)}, false)
"""
