"""Shared experiment helpers for parsing seeding methods, running trials and building reports."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clusterframe.errors import InvalidInput
from clusterframe.functions.draws import derive_seed
from clusterframe.functions.packing import WHOLE_TABLE
from clusterframe.model import Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.seeding import Seeding, choose_seeds
from clusterframe.operators.training import Fit, LloydRun, train
from clusterframe.sources.small import create_local_dataframe

MODEL_COLUMNS = "seeds array<array<double>>, centroids array<array<double>>"


class Method(NamedTuple):
    """A seeding method; `parallel` oversamples by `lk_ratio` times k."""

    method: str
    lk_ratio: float = 0.0
    rounds: int = 0

    @classmethod
    def parse(cls, spec: str, rounds: int) -> Self:
        """Parse a method spec: `random`, `plus_plus` or `parallel_<lk_ratio>`."""
        if spec in ("random", "plus_plus"):
            return cls(spec)
        name, _, ratio = spec.partition("_")
        if name == "parallel" and ratio.replace(".", "", 1).isdecimal():
            return cls(name, float(ratio), rounds)
        raise InvalidInput(
            f"unknown method {spec!r}; use random, plus_plus or parallel_<lk_ratio>"
        )

    def seeding(self, k: int, seed: int, group: int = WHOLE_TABLE) -> Seeding:
        """Build this method's `Seeding` for one group, with its own derived random seed."""
        run_seed = derive_seed(seed, *self, k, group)
        return Seeding(self.method, k, self.lk_ratio * k, self.rounds, run_seed, group)


class Trial(NamedTuple):
    """A seeding step followed by at most `iterations` Lloyd updates."""

    seeding: Seeding
    iterations: int


def run_trials(blocks: PointBlocks, trials: Sequence[Trial]) -> list[Fit]:
    """Seed and train all trials, sharing data scans between them."""
    initial_centroids = choose_seeds(blocks, [trial.seeding for trial in trials])
    runs = [
        LloydRun(centroids, trial.iterations, group=trial.seeding.group)
        for trial, centroids in zip(trials, initial_centroids)
    ]
    return train(blocks, runs)


def models_by_group(
    models: DataFrame | Centroids, group_col: str | None
) -> dict[int, Centroids]:
    """Return centroids keyed by group, or by `WHOLE_TABLE` if `group_col` is not set."""
    return (
        Centroids.by_key(models, group_col)
        if group_col
        else {WHOLE_TABLE: Centroids.of(models)}
    )


def summarize_fit(fit: Fit) -> dict:
    """Return the summary fields of one fit for use in reports."""
    return {
        "seeds": list(fit.seeds),
        "centroids": list(fit.centroids.vectors),
        "updates": fit.updates,
        "seed_cost": fit.steps[0].cost,
        "final_cost": fit.cost,
    }


def build_report(
    points: DataFrame,
    rows: Iterable[dict],
    schema_ddl: str,
    group_col: str | None = None,
) -> DataFrame:
    """Build a DataFrame from `rows` with `schema_ddl`, prepending `group` as `group_col` if set."""
    schema = StructType.fromDDL(schema_ddl)
    if group_col:
        schema = StructType([points.schema[group_col], *schema])
        rows = (row | {group_col: row["group"]} for row in rows)
    return create_local_dataframe(points.sparkSession, rows, schema)
