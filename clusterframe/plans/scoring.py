"""Score records and exported text lines with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from clusterframe.plans.loading import LINE_COLUMNS
from clusterframe.plans.saved_model import RecordModel, VectorModel
from clusterframe.sources.lines import parse_lines
from clusterframe.sources.scratch import cached
from clusterframe.sources.versioned import VersionedFolder


def score_records(
    records: DataFrame,
    model: RecordModel | VectorModel,
    id_col: str,
    output_dir: str,
    keep: Sequence[str] = (),
) -> VersionedFolder:
    """Publish each record's cluster and distance as `assignments`, and rejects as `quarantine`.

    Columns in `keep` are passed through to the assignments. Raises an error if a model feature is
    missing from the input schema or has an incompatible type.
    """
    folder = VersionedFolder(records.sparkSession, output_dir)
    folder.publish(
        assignments=model.assign(records).select(id_col, *keep, "cluster_id", "dist2"),
        quarantine=model.rejects(records),
    )
    return folder


def score_lines(
    lines: DataFrame, schema: StructType, model_dir: str, output_dir: str
) -> VersionedFolder:
    """Publish each line's cluster and distance as `scores`, using only the saved model.

    Lines that cannot be scored go to `quarantine`, with the status `malformed` or `unseen_category`
    and a detailed `reason`. Rows are deduplicated by `line_id`.
    """
    model = RecordModel.load(lines.sparkSession, model_dir)
    parsed = parse_lines(lines, schema).withColumnRenamed("status", "parsing")
    is_parsed = col("parsing") == "ok"
    scored = model.score(parsed).select(
        "line_id",
        "cluster_id",
        "dist2",
        when(is_parsed, col("status")).otherwise("malformed").alias("status"),
        when(is_parsed, col("status")).otherwise(col("parsing")).alias("reason"),
        expr("if(cluster_id IS NULL, file_name, null) AS file_name"),
        expr("if(cluster_id IS NULL, raw_line, null) AS raw_line"),
    )
    folder = VersionedFolder(lines.sparkSession, output_dir)
    with cached(scored.dropDuplicates(["line_id"])) as deduped:
        folder.publish(
            scores=deduped.filter("status = 'ok'").select(
                "line_id", "cluster_id", "dist2"
            ),
            quarantine=deduped.filter("status != 'ok'").select(
                *LINE_COLUMNS, "status", "reason"
            ),
        )
    return folder
