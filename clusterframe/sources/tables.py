"""Batch and streaming Parquet readers, and schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clusterframe.errors import require

# Approximate input size per core for each micro-batch when streaming a stored table.
_BATCH_BYTES_PER_CORE = 128 << 20

# Spark reports at least this size for a source with no size statistics.
UNKNOWN_BYTES = 1 << 56

# Logical plan nodes that process each row independently.
_ROW_WISE_PLAN_NODES = {"Filter", "Project", "SubqueryAlias", "View"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(_table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files at `path` in micro-batches of `batch_bytes`."""
    # By default, Spark skips new files modified more than a week before the latest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` as a stream."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # Spark can only stream a single file if its path is a glob pattern.
    return stream_files(
        spark, _table_path(data_dir, f"{{{name}}}"), schema, batch_bytes
    )


def check_schema(rows: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the expected column names and types and return `rows`. Extra columns are allowed."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    require(not mismatches, "unexpected schema: " + "; ".join(mismatches))
    return rows


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return Spark's total size estimate for the sources of `rows` (very large if unknown)."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def is_table_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is a deterministic table scan with only filters and projections."""
    plan = rows._jdf.queryExecution().analyzed()
    if rows.isStreaming or not plan.deterministic():
        return False
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def _table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"
