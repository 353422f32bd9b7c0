"""Storage for intermediate data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clusterframe.errors import require


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        require(
            sc.master.startswith("local"),
            "set spark.checkpoint.dir to a folder that every executor can reach",
        )
        checkpoint_dir = tempfile.mkdtemp(prefix="clusterframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. An existing cache is left unchanged."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
