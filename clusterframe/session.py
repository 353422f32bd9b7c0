"""SparkSession configuration. The library accepts any session; the CLI builds its own."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.app.name": "clusterframe",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Avoid a TCP ACK delay in each Python task, which adds up over many scans.
    "spark.python.unix.domain.socket.enabled": "true",
    # Generated code for wide scans is slow to warm up. A larger cache keeps it from being
    # evicted by the many small plans that run between scans.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_settings = {
        key: settings[key] for key in settings if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)
