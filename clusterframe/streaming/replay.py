"""Replay a stored table through a streaming job, one calendar day per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clusterframe.sources.files import glob_paths, move_folder
from clusterframe.sources.tables import stream_files
from clusterframe.sources.versioned import VersionedFolder


def replay_by_day(
    rows: DataFrame,
    schema: StructType,
    time_col: str,
    work_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay `rows` in date order. `start_job` must stop after processing the available data.

    The table is partitioned by day once, in parallel. Each partition is then moved to the inbox
    directory while the job is stopped, so that a day of any size forms exactly one micro-batch.
    To resume after an interruption, call again with the same `work_dir`.
    """
    spark = rows.sparkSession
    staged = VersionedFolder(spark, f"{work_dir}/staged")
    if not staged.versions():
        dated_df = rows.withColumn("day", unix_date(col(time_col).cast("date")))
        with staged.new_version() as path:
            dated_df.filter("day IS NOT NULL").write.partitionBy("day").parquet(path)
    inbox = f"{work_dir}/inbox"
    stream_df = stream_files(spark, f"{inbox}/*", schema)
    partition_paths = glob_paths(spark, staged.path(), "day=*")
    pending_days = sorted(
        (int(path.rpartition("=")[2]), path) for path in partition_paths
    )
    if glob_paths(spark, inbox, "*") or not pending_days:
        start_job(
            stream_df
        ).awaitTermination()  # Finish any day moved by a previous run.
    for day, path in pending_days:
        move_folder(spark, path, f"{inbox}/{day}")
        start_job(stream_df).awaitTermination()
