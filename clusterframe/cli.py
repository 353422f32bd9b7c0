"""Cluster Parquet tables on Spark. Run a command with --help for its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clusterframe.errors import InvalidInput
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.model import StopRule
from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.seeding.settings import METHODS
from clusterframe.operators.training import LloydRun, MiniBatchRun
from clusterframe.plans.assignments import AssignmentTable
from clusterframe.plans.clustering import (
    DEFAULT_MAX_ITERATIONS,
    cluster_records,
    cluster_vectors,
)
from clusterframe.plans.loading import ingest_lines, prepare_records
from clusterframe.plans.rebuilding import rebuild_model
from clusterframe.plans.saved_model import RecordModel, VectorModel
from clusterframe.plans.scoring import score_lines, score_records
from clusterframe.queries import (
    experiments,
    inspection,
    preparation,
    scoring,
    seeding,
    serving,
    streams,
    training,
)
from clusterframe.session import build_session
from clusterframe.sources.mixture import gaussian_mixture
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_LINE_SCHEMA,
    CONNECTION_MESSAGE_SCHEMA,
)
from clusterframe.sources.tables import stream_files
from clusterframe.sources.versioned import VersionedFolder
from clusterframe.streaming.means import stream_cluster_means
from clusterframe.streaming.scoring import stream_assignments, stream_hourly_costs

_STREAMS = {
    "assignments": stream_assignments,
    "hourly-costs": stream_hourly_costs,
    "means": stream_cluster_means,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message instead of a traceback."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clusterframe").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (InvalidInput, FileNotFoundError) as error:
        raise SystemExit(f"clusterframe: {error}") from error


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `clusterframe.queries`, keyed by name."""
    modules = (
        preparation,
        scoring,
        seeding,
        training,
        experiments,
        inspection,
        serving,
        streams,
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a Gaussian mixture and write its points and centres."""
    mixture = gaussian_mixture(
        spark,
        args.n_per_cluster,
        args.k,
        args.dim,
        args.variance,
        args.standardize,
        args.seed,
    )
    VersionedFolder(spark, args.output).publish(**mixture._asdict())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load exported connection lines into a typed table, quarantining invalid lines."""
    ingest_lines(spark.read.parquet(args.lines), CONNECTION_LINE_SCHEMA, args.output)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write records as shuffled vectors, with their dictionary and scaler."""
    records_df = spark.read.parquet(args.records)
    columns = args.features, args.id_col, args.label_col
    prepare_records(records_df, *columns, args.output, args.standardize, args.seed)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster records or vectors; write the model, the assignments and the rejected rows."""
    stop_rule = StopRule(args.tolerance)
    if args.batch_fraction is None:
        trainer = partial(LloydRun, iterations=args.updates, stop=stop_rule)
    else:
        batch_kwargs = {"fraction": args.batch_fraction, "seed": args.seed}
        trainer = partial(
            MiniBatchRun, iterations=args.updates, stop=stop_rule, **batch_kwargs
        )
    records_df = spark.read.parquet(args.records)
    init = spark.read.parquet(args.start) if args.start else args.seeding
    sampling_args = args.k, args.oversampling, args.rounds
    train_args = args.id_col, args.output, *sampling_args, trainer, args.seed, init
    if args.vector_col:
        model, _ = cluster_vectors(records_df, *train_args, args.vector_col, args.dim)
    else:
        label_col = None if args.k or args.start else args.label_col
        dataset = prepare_dataset(
            records_df, args.features, label_col, args.standardize
        )
        model, _ = cluster_records(dataset, *train_args)
    model.clusters.select("cluster_id", "n", "total_cost").show(model.centroids.k)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score records or vectors with a saved model."""
    if args.vector_col:
        model = VectorModel.load(spark, args.model, features_col=args.vector_col)
    else:
        model = RecordModel.load(spark, args.model)
    score_records(spark.read.parquet(args.records), model, args.id_col, args.output)


def _score_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score exported connection lines with a saved model."""
    score_lines(
        spark.read.parquet(args.lines), CONNECTION_LINE_SCHEMA, args.model, args.output
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a table of assignments from an archive, or merge messages into it."""
    table = AssignmentTable(RecordModel.load(spark, args.model), args.table)
    if args.archive:
        table.create(spark.read.parquet(args.archive))
    if args.messages:
        table.merge(spark.read.parquet(args.messages))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain a saved model on an archive and later messages, including new categories."""
    input_dfs = spark.read.parquet(args.archive), spark.read.parquet(args.messages)
    rebuild_model(RecordModel.load(spark, args.model), *input_dfs, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream connection messages from a directory and apply a saved model."""
    messages_df = stream_files(
        spark, args.messages, CONNECTION_MESSAGE_SCHEMA, args.batch_bytes
    )
    model = RecordModel.load(spark, args.model)
    _STREAMS[args.result](
        messages_df, model, args.output, args.interval
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of tables, and show or write its result."""
    result_df = get_builtin_jobs()[args.job](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("clusterframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help="path")
        return subparser

    generate = add_command("generate", _generate, "output")
    generate.add_argument("--n-per-cluster", type=int, default=50)
    generate.add_argument("--k", type=int, default=10)
    generate.add_argument("--dim", type=int, default=15)
    generate.add_argument("--variance", type=float, default=10.0, help="of the centres")
    add_command("ingest", _ingest, "lines", "output")
    prepare = add_command("prepare", _prepare, "records", "output")
    train = add_command("train", _train, "records", "output")
    train.add_argument("--k", type=int, help="default: the number of labels")
    init_group = train.add_mutually_exclusive_group()
    init_group.add_argument("--seeding", choices=METHODS, default="parallel")
    init_group.add_argument(
        "--start", help="path of (cluster_id, centroid) to train from"
    )
    train.add_argument(
        "--dim", type=int, help="of valid vectors; default: the commonest"
    )
    train.add_argument("--oversampling", type=float, help="default: ten times k")
    train.add_argument(
        "--rounds", type=int, default=0, help="of sampling; 0 lets the data decide"
    )
    train.add_argument(
        "--batch-fraction", type=float, help="train on mini-batches of this share"
    )
    train.add_argument(
        "--updates", type=int, default=DEFAULT_MAX_ITERATIONS, help="at most"
    )
    train.add_argument(
        "--tolerance", type=float, default=1e-4, help="0 makes all updates"
    )
    score = add_command("score", _score, "model", "records", "output")
    add_command("score-lines", _score_lines, "model", "lines", "output")
    upsert = add_command("upsert", _upsert, "model", "table")
    upsert.add_argument("--archive", help="path of the records to start the table from")
    upsert.add_argument("--messages", help="path of the messages to merge")
    add_command("rebuild", _rebuild, "model", "archive", "messages", "output")
    stream = add_command("stream", _stream, "model", "messages", "output")
    stream.add_argument("--result", choices=_STREAMS, default="assignments")
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    stream.add_argument("--batch-bytes", type=int, help="default: all that has arrived")
    run = add_command("run", _run)
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in get_builtin_jobs().items()
    )
    run.add_argument(
        "job", choices=get_builtin_jobs(), metavar="job", help="one of those below"
    )
    run.add_argument("tables", help="folder of Parquet tables")
    run.add_argument("--output", help="path to write the result to")

    for command in (generate, prepare, train):
        command.add_argument(
            "--standardize", action=argparse.BooleanOptionalAction, default=True
        )
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for command in (prepare, train):
        command.add_argument("--features", nargs="+", default=CONNECTION_FEATURES)
        command.add_argument(
            "--label-col", default="label", help="'' if there are no labels"
        )
    for command in (prepare, train, score):
        command.add_argument("--id-col", default="conn_id")
    for command in (train, score):
        command.add_argument("--vector-col", help="an array column to take as it is")
    return parser
