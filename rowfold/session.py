"""SparkSession helpers and the library's recommended configuration. Every job also runs on a default session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is under this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column operation costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rowfold").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_sibling_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in the same application, with the configuration of ``spark`` and isolated temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # getOrCreate on an existing session can leave it with application-level configs that cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a sibling session's DataFrame to ``spark``. This works because a union uses its left input's session."""
    return spark.range(0).select().unionByName(df, allowMissingColumns=True)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
