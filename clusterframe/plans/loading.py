"""Jobs that validate, prepare and publish input data, quarantining rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from clusterframe.errors import TooFewPoints
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.operators.ordering import shuffle_rows, shuffle_with_positions
from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.validation import invalid_points, valid_points
from clusterframe.sources.lines import parse_lines
from clusterframe.sources.scratch import cached
from clusterframe.sources.versioned import VersionedFolder

LINE_COLUMNS = ["line_id", "file_name", "raw_line"]


def ingest_lines(
    lines: DataFrame, schema: StructType, output_dir: str
) -> VersionedFolder:
    """Incrementally load new lines into the `records` and `quarantine` tables in `output_dir`.

    Each run adds one version containing only the new lines, so read the tables with `read_all`.
    Rows with the same `line_id` are assumed to be identical and are deduplicated.
    """
    folder = VersionedFolder(lines.sparkSession, output_dir)
    lines = lines.select(LINE_COLUMNS).distinct()
    if folder.versions():
        loaded_ids = folder.read_all("records").select("line_id")
        quarantined_ids = folder.read_all("quarantine").select("line_id")
        lines = lines.join(loaded_ids.union(quarantined_ids), "line_id", "left_anti")
    rejected_text = expr("if(status = 'ok', null, raw_line)")
    with cached(
        parse_lines(lines, schema).withColumn("raw_line", rejected_text)
    ) as parsed:
        folder.publish(
            records=parsed.filter("status = 'ok'").select(
                "line_id", "file_name", *schema.names
            ),
            quarantine=parsed.filter("status != 'ok'").selectExpr(
                *LINE_COLUMNS, "status AS reason"
            ),
        )
    return folder


def validate_points(
    rows: DataFrame, dim: int, output_dir: str, features_col: str = "features"
) -> VersionedFolder:
    """Publish the rows with valid vectors as `points`, and all others as `quarantine`."""
    folder = VersionedFolder(rows.sparkSession, output_dir)
    folder.publish(
        points=valid_points(rows, dim, features_col),
        quarantine=invalid_points(rows, dim, features_col),
    )
    if folder.read("points").isEmpty():
        raise TooFewPoints(
            f"no row has {dim} finite values; {output_dir} holds the reasons"
        )
    return folder


def prepare_records(
    records: DataFrame,
    feature_cols: Sequence[str],
    id_col: str,
    label_col: str | None,
    output_dir: str,
    standardize: bool = True,
    seed: int = DEFAULT_SEED,
) -> VersionedFolder:
    """Publish shuffled, labelled `vectors`, with their `dictionary`, `scaler` and `quarantine`."""
    dataset = prepare_dataset(records, feature_cols, standardize=standardize)
    columns = [name for name in (id_col, label_col, "features") if name]
    vectors = shuffle_rows(dataset.points.select(columns), seed, id_col)
    folder = VersionedFolder(records.sparkSession, output_dir)
    folder.publish(
        vectors=vectors, quarantine=dataset.rejects, **dataset.encoder.tables()
    )
    return folder


def write_shuffled(
    records: DataFrame, id_col: str, output_dir: str, seed: int = DEFAULT_SEED
) -> VersionedFolder:
    """Publish `records` with all columns, in reproducible random order indexed by `shuffle_pos`."""
    folder = VersionedFolder(records.sparkSession, output_dir)
    folder.publish(records=shuffle_with_positions(records, seed, id_col))
    return folder
