"""Small test tables of edge-case rows. All records and raw lines are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_MESSAGE_SCHEMA,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_RECORD_SCHEMA,
    MIXTURE_POINT_SCHEMA,
)

EPOCH = datetime(2025, 3, 8, 22)

# Includes two Unicode forms of one word and two characters that sort differently in UTF-8 and UTF-16.
SERVICES = [
    "web",
    "Web",
    "web ",
    "",
    "x" * 2000,
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
SERVICES += ["\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
LABELS = ["normal", "Normal", "", "flood", None]


def connection(conn_id: int, **changes) -> dict:
    """Build a complete connection record with values derived deterministically from `conn_id`."""
    rng = np.random.default_rng(abs(conn_id))
    label_index = conn_id % len(LABELS)
    return {
        **dict.fromkeys(CONNECTION_NUMERIC_COLS, 0),
        "conn_id": conn_id,
        "host_id": conn_id % 4,
        "started_at": EPOCH + timedelta(minutes=17 * (conn_id % 40)),
        "protocol_type": ["tcp", "udp"][label_index % 2],
        "service": SERVICES[conn_id % len(SERVICES)],
        "flag": "DONE",
        "duration": 20 * label_index + int(rng.integers(30)),
        "src_bytes": int(rng.integers(2**34)),
        "conn_count": 100 * label_index + int(rng.integers(50)),
        "srv_count": 7,
        "serror_rate": float(rng.random()),
        "same_srv_rate": 0.1,
        "label": LABELS[label_index],
        **changes,
    }


def make_message(msg_id: int, conn_id: int, minute: int = 0, **changes) -> dict:
    """Build a connection feed message with values derived deterministically from `msg_id`."""
    metadata = {
        "msg_id": msg_id,
        "received_at": EPOCH + timedelta(minutes=minute),
        "conn_id": conn_id,
    }
    return {**connection(msg_id + 5000), **metadata, **changes}


def format_line(record: dict, **changes) -> str:
    """Format a record as a line of a CSV export."""
    values = {**record, **changes}
    return ",".join(
        [*(str(values[name]) for name in CONNECTION_FEATURES), f"{values['label']}."]
    )


def write_rows(path: Path, rows: list[dict], schema=None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema and to_arrow_schema(schema)), path)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all tables as Parquet, using two part files for those that scale with data volume."""
    data_tables = {
        "net_connections": (_connections(), CONNECTION_RECORD_SCHEMA),
        "connection_feed": (_feed(), CONNECTION_MESSAGE_SCHEMA),
        "connection_lines": (_lines(), None),
        "mixture_points": (_points(), MIXTURE_POINT_SCHEMA),
        "embeddings": (_embeddings(), None),
        "lineitem": (_line_items(), None),
        "customer": (_customers(), None),
    }
    for name, (rows, schema) in data_tables.items():
        for part in range(2):
            write_rows(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::2],
                schema,
            )
    for name, rows in _models().items():
        write_rows(output_dir / f"{name}.parquet", rows)


def _connections() -> list[dict]:
    duplicates = [{**connection(1), "conn_id": conn_id} for conn_id in range(-40, 0)]
    return [
        *map(connection, range(80)),
        *duplicates,
        connection(2**62, host_id=None, started_at=None),
        connection(101, label="loner", hot=90),
        connection(102, serror_rate=math.nan, service="only here", label="only here"),
        connection(103, rerror_rate=-math.inf),
        connection(104, service=None),
        connection(105, duration=None),
        connection(106, diff_srv_rate=-0.0),
    ]


def _feed() -> list[dict]:
    return [
        *(
            make_message(msg_id, 1000 + msg_id % 25, minute=msg_id % 3)
            for msg_id in range(40)
        ),
        *[make_message(3, 1003)] * 3,
        make_message(50, 5, started_at=datetime(1999, 12, 31, 23, 59, 59)),
        make_message(51, 6, started_at=None),
        make_message(52, -7, serror_rate=1e100),
        make_message(53, -7, minute=9),
        make_message(54, 1001, minute=99, service="only here"),
        make_message(55, 8, service=None, flag="NEW"),
        *[make_message(56, 1002, minute=99, same_srv_rate=math.inf)] * 2,
    ]


def _lines() -> list[dict]:
    record = connection(5)
    valid_line = format_line(record)
    invalid_numbers = [
        "?",
        "",
        " 1",
        "+1",
        "1e3",
        "1.",
        ".5",
        "NaN",
        "Infinity",
        "\u0663",
        "1\n",
        "9" * 400,
    ]
    raw_lines = [
        *(format_line(connection(conn_id)) for conn_id in range(12)),
        *(
            format_line(record, duration=value)
            for value in [*invalid_numbers, "-0.50", "007", "9" * 30]
        ),
        *(format_line(record, label=label) for label in ["", ".", "two.\n"]),
        *(
            valid_line + suffix
            for suffix in ["\r", "\r\r", "\r\n", ",", "," + valid_line * 300]
        ),
        *[
            None,
            "",
            "\r",
            " ",
            valid_line[:-1],
            valid_line[:40],
            ",".join([*CONNECTION_FEATURES, "label"]),
        ],
        format_line(record, service="unheard of"),
        format_line(record, service='"a,b"'),
    ]
    rows = [
        {
            "line_id": line_id,
            "file_name": f"export-{line_id % 2}.csv",
            "raw_line": raw_line,
        }
        for line_id, raw_line in enumerate(raw_lines)
    ]
    return rows + rows[::5]


def _points() -> list[dict]:
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(90, 15)) + 4 * rng.integers(-1, 2, (90, 1))).tolist()
    for vector in vectors:
        vector[3] = 0.1
    invalid_vectors = [
        [value, *vectors[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_vectors += [
        None,
        [],
        [1.0] * 14,
        [None] * 16,
        [None, math.nan, *[0.0] * 13],
    ]
    weights = [1.0, 3.0, 0.25, 0.0, -1.0, None, math.nan, math.inf]
    return [
        {
            "point_id": 7 * i - 50,
            "mixture": 999 if vector == [] else [1, 10, 55][i % 3],
            "created_at": EPOCH
            + timedelta(hours=i % 5 * 9, days=30 * (vector is None)),
            "weight": weights[i % len(weights)],
            "features": vector,
        }
        for i, vector in enumerate(
            [*vectors, *vectors[:1] * 40, [0.0] * 15, *invalid_vectors]
        )
    ]


def _models() -> dict[str, list[dict]]:
    """Build models with sparse unsorted ids, duplicate centroids, an outlier and a tie at the origin."""
    coordinates = {2**40: 3.0, 17: -0.5, -4: 0.5, 9: 3.0, 3: -5.0, 30: 400.0}
    initial_model = [
        {"cluster_id": key, "centroid": [value] * 15}
        for key, value in coordinates.items()
    ]
    fine_vectors = np.random.default_rng(2).normal(0, 3, (300, 15)).tolist()

    def make_snapshot(
        snapshot_no: int, factor: float, model: list[dict] = initial_model
    ) -> list[dict]:
        scaled_rows = (
            {**row, "centroid": np.multiply(row["centroid"], factor)} for row in model
        )
        return [{**row, "snapshot_no": np.int32(snapshot_no)} for row in scaled_rows]

    renumbered_model = [
        {**row, "cluster_id": row["cluster_id"] + 100} for row in initial_model
    ]
    return {
        "start_centroids": initial_model,
        "fine_centroids": [
            {"cluster_id": -key, "centroid": vector}
            for key, vector in enumerate(fine_vectors + fine_vectors[:50])
        ],
        "centroid_snapshots": [
            *make_snapshot(-1, 2.0),
            *make_snapshot(4, 1.0),
            *make_snapshot(5, 1.0),
            *make_snapshot(8, 1 + 2**-20),
            *make_snapshot(20, 1.0, initial_model[:4]),
            *make_snapshot(21, 0.25, renumbered_model),
        ],
        "mixture_centres": [
            {
                "centre_id": key,
                "mixture": np.int32(mixture),
                "centre": np.full(15, key - 2, "f4"),
            }
            for key, mixture in enumerate([1, 1, 1, 10, 999])
        ],
    }


def _embeddings() -> list[dict]:
    vectors = np.random.default_rng(3).normal(size=(30, 64)).tolist()
    edge_cases = [None, [1.0] * 63, [math.nan] * 64, vectors[0]]
    return [
        {"vec_id": key - 2, "embedding": vector, "label": [10, 2, -1, None, 2][key % 5]}
        for key, vector in enumerate(edge_cases + vectors)
    ]


def _customers() -> list[dict]:
    return [
        {"c_custkey": key, "c_name": name, "c_mktsegment": ["B", None, "A"][key % 3]}
        for key, name in enumerate([*SERVICES, None, *SERVICES[:3]])
    ]


def _line_items() -> list[dict]:
    rng = np.random.default_rng(4)
    rows = [
        {
            "l_quantity": float(rng.integers(1, 50)),
            "l_extendedprice": 1e6 + float(rng.normal(0, 100)),
            "l_discount": [0.0, 0.05, 0.1, None, math.nan][i % 5],
            "l_tax": 0.07,
            "l_linestatus": ["F", "O", "o", "O", "F", "F", None][i % 7],
            "l_returnflag": ["A", "N", "R", None][i % 4],
        }
        for i in range(120)
    ]
    return rows + rows[:9]
