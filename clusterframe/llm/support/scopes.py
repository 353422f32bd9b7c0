"""Scopes that clean up intermediate tables once no result depends on them.

A scope tracks only the paths generated by `new_table_path` while it was active. These have unique
random names, so data written by a caller or another job is never deleted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clusterframe.sources.scratch import new_folder


class TableScope:
    """Tracks the intermediate tables created in a `table_scope` that have not been deleted."""

    def __init__(self):
        self.tables: dict[str, SparkSession] = {}

    def keep_only(self, *results: DataFrame) -> None:
        """Delete the tracked tables that are not referenced by any of `results`."""
        referenced_paths = " ".join(
            root for result in results for root in _get_scan_root_paths(result)
        )
        for path in list(self.tables):
            if path.rpartition("/")[2] not in referenced_paths:
                _delete_path(self.tables.pop(path), path)


_current_scope: ContextVar[TableScope | None] = ContextVar("table_scope", default=None)


@contextmanager
def table_scope() -> Iterator[TableScope]:
    """Track tables created in the block, passing those that remain to the parent scope, if any.

    If the block raises an exception, all of its tables are deleted.
    """
    parent, scope = _current_scope.get(), TableScope()
    token = _current_scope.set(scope)
    try:
        yield scope
    except Exception:
        scope.keep_only()
        raise
    finally:
        _current_scope.reset(token)
    if parent:
        parent.tables |= scope.tables


def tidy[**Arguments, Result](
    operator: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Wrap an operator to delete intermediate tables unused by the DataFrame or model it returns."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with table_scope() as scope:
            result = operator(*args, **kwargs)
            outputs = (
                [result] if isinstance(result, DataFrame) else vars(result).values()
            )
            scope.keep_only(
                *(value for value in outputs if isinstance(value, DataFrame))
            )
        return result

    return wrapper


def new_table_path(spark: SparkSession) -> str:
    """Return an unused path in the shared folder and register it with the innermost scope."""
    path = new_folder(spark, "corpus")
    if scope := _current_scope.get():
        scope.tables[path] = spark
    return path


def _get_scan_root_paths(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths of each file scan. Avoids `inputFiles`, which can list millions of files."""
    plan = rows._jdf.queryExecution().analyzed()
    for query in [plan, *_scala_seq_to_list(plan.subqueriesAll())]:
        for leaf in _scala_seq_to_list(query.collectLeaves()):
            relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                yield relation.location().rootPaths().mkString(" ")


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
