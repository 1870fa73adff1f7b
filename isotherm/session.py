"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise accumulate checkpointed data from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages exceed the default codegen cache size of 100 classes, which would force
    # a stream to recompile them all for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in a cloned session. Disabling isolation lets them share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Weather data compresses 10x and is expensive to parse or sort, so even small inputs are worth
# splitting across all cores. Large inputs are still split by `spark.sql.files.maxPartitionBytes`.
FINE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}
# A default 128 MB split decompresses to more silver rows than a task can sort without spilling.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    **FINE_SPLIT_SETTINGS,
}


def build_session(
    app_name: str = "isotherm",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with this package's defaults, overridden by `settings`.

    The defaults do not affect results, so jobs also work with any other session. Configure resource
    sizing, storage credentials and connector packages through `spark-submit`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, {"spark.sql.session.timeZone": "UTC", **FINE_SPLIT_SETTINGS})
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` for the rest of the session, skipping keys that are already set."""
    for key, value in _filter_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


@contextmanager
def applying(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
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


def applying_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply `settings` like `applying`, skipping keys that are already set."""
    return applying(spark, _filter_unset_settings(spark, settings))


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
