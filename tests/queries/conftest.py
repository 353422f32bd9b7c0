"""Input tables as NumPy arrays, prepared with DuckDB so they are independent of the library."""

import numpy as np
import pytest

from clusterframe.queries.inputs_sql import (
    ARCHIVE_CTES,
    FEED_CTES,
    POINTS_CTES,
    SCALED_MIXTURES_CTES,
)
from tests.compare import connect_duckdb


@pytest.fixture(scope="session")
def select(data_dir):
    """Run SQL on the input tables and return one array per column (2-D for vector columns)."""
    with connect_duckdb(data_dir) as connection:
        yield lambda sql: {
            name: np.array(values)
            for name, values in connection.sql(sql).to_arrow_table().to_pydict().items()
        }


@pytest.fixture(scope="session")
def points(select):
    weight_expr = "if(isfinite(weight) AND weight > 0, weight, 0) AS weight"
    return select(
        f"WITH {POINTS_CTES} SELECT point_id, {weight_expr}, x FROM points ORDER BY point_id"
    )


@pytest.fixture(scope="session")
def start(select):
    return select("FROM start_centroids ORDER BY cluster_id")["centroid"]


@pytest.fixture(scope="session")
def archive(select):
    return select(
        f"WITH {ARCHIVE_CTES} SELECT conn_id, host_id, label, x FROM vectors ORDER BY conn_id"
    )


@pytest.fixture(scope="session")
def class_means(select):
    return select(f"WITH {ARCHIVE_CTES} FROM classes ORDER BY cluster_id")["centroid"]


@pytest.fixture(scope="session")
def messages(select):
    return select(
        f"WITH {FEED_CTES} SELECT msg_id, label, x FROM messages ORDER BY msg_id"
    )


@pytest.fixture(scope="session")
def mixtures(select):
    """Return standardized vectors keyed by (mixture, kind), where kind is `point` or `centre`."""
    rows = select(f"WITH {SCALED_MIXTURES_CTES} FROM scaled ORDER BY id")
    return {
        (mixture, kind): rows["x"][
            (rows["mixture"] == mixture) & (rows["kind"] == kind)
        ]
        for mixture, kind in set(zip(rows["mixture"].tolist(), rows["kind"].tolist()))
    }
