"""Spark session setup and default configuration for this library."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and iterative fits reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Log rows compress to a few bytes, so Spark's default 128 MB split holds over ten million rows, and a task buffers
# its whole split for a wide shuffle. The file open cost is scaled down to match, so small files still share tasks.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8192kb",
    "spark.sql.files.openCostInBytes": "256kb",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library works with any other session too."""
    builder = SparkSession.builder.appName("courtside").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session. They stay in effect for plans that run later."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset on the session or still at their ``SMALL_SPLIT_SETTINGS`` value."""
    current = {key: spark.conf.get(key, None) for key in settings}
    overridable = {
        key: value
        for key, value in current.items()
        if value in (None, SMALL_SPLIT_SETTINGS.get(key))
    }
    for key in overridable:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in overridable.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
