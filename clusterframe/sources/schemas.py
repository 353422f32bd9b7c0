"""Schema definitions for network connection records and vector tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


# The 41 connection features, in the column order used by both the table and exported lines.
_FEATURE_FIELDS = [
    *_fields(LongType(), "duration"),
    *_fields(StringType(), "protocol_type service flag"),
    *_fields(LongType(), "src_bytes dst_bytes"),
    *_fields(
        IntegerType(),
        """land wrong_fragment urgent hot num_failed_logins logged_in num_compromised root_shell
        su_attempted num_root num_file_creations num_shells num_access_files num_outbound_cmds
        is_host_login is_guest_login conn_count srv_count""",
    ),
    *_fields(
        DoubleType(),
        """serror_rate srv_serror_rate rerror_rate srv_rerror_rate same_srv_rate diff_srv_rate
        srv_diff_host_rate""",
    ),
    *_fields(IntegerType(), "dst_host_count dst_host_srv_count"),
    *_fields(
        DoubleType(),
        """dst_host_same_srv_rate dst_host_diff_srv_rate dst_host_same_src_port_rate
        dst_host_srv_diff_host_rate dst_host_serror_rate dst_host_srv_serror_rate
        dst_host_rerror_rate dst_host_srv_rerror_rate""",
    ),
]

CONNECTION_FEATURES = tuple(field.name for field in _FEATURE_FIELDS)
CONNECTION_CATEGORICAL_COLS = tuple(
    field.name for field in _FEATURE_FIELDS if field.dataType == StringType()
)
CONNECTION_NUMERIC_COLS = tuple(
    name for name in CONNECTION_FEATURES if name not in CONNECTION_CATEGORICAL_COLS
)

CONNECTION_LINE_SCHEMA = StructType([*_FEATURE_FIELDS, *_fields(StringType(), "label")])

CONNECTION_RECORD_SCHEMA = StructType(
    [
        *_fields(LongType(), "conn_id host_id"),
        *_fields(TimestampNTZType(), "started_at"),
        *CONNECTION_LINE_SCHEMA,
    ]
)

CONNECTION_MESSAGE_SCHEMA = StructType(
    [
        *_fields(LongType(), "msg_id"),
        *_fields(TimestampNTZType(), "received_at"),
        *CONNECTION_RECORD_SCHEMA,
    ]
)

# Deduplication keeps the latest message per connection, ordered by these columns.
MESSAGE_ORDER_COLS = ("received_at", "msg_id")

MIXTURE_POINT_SCHEMA = StructType(
    [
        StructField("point_id", LongType()),
        StructField("mixture", IntegerType()),
        StructField("created_at", TimestampNTZType()),
        StructField("weight", DoubleType()),
        StructField("features", ArrayType(FloatType())),
    ]
)
