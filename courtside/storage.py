"""Shared storage: file system helpers and intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from courtside.session import default_settings

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The characters that Spark escapes in partition folder names, and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(column: str, value: object) -> str:
    """Return the Hive-style folder name that Spark uses for a partition column value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", "" if value is None else str(value)
    )
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly inside a folder, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    )


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the operating system path, or None if the path is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_input_smaller_than(rows: DataFrame, n_files: int, n_bytes: int) -> bool:
    """Return whether a DataFrame is file-backed and reads fewer than ``n_files`` files and ``n_bytes`` bytes."""
    # Keep the list in the JVM, since it may contain millions of paths.
    files = rows._jdf.inputFiles()
    resolved_paths = (
        _resolve_hadoop_path(rows.sparkSession, unquote(uri)) for uri in files
    )
    return (
        0 < len(files) < n_files
        and sum(
            file_system.getFileStatus(path).getLen()
            for file_system, path in resolved_paths
        )
        < n_bytes
    )


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per folder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/courtside-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary folder and delete it when the block succeeds. On failure it is kept for recovery."""
    folder = new_folder_path(spark, "work", parent)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so no tasks run for it."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write rows to shared storage and read them back, which truncates lineage and gives Spark accurate size statistics.

    Without a ``parent`` folder, the new table is deleted when the application exits.
    """
    path = new_folder_path(rows.sparkSession, "rows", parent)
    rows.write.parquet(path)
    if parent is None:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        file_system.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the block succeeds."""
    with temporary_folder(spark) as folder:
        yield lambda rows: materialize(rows, folder)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a block, so repeated reads compute them exactly once."""
    with scratch(rows.sparkSession) as materializer:
        yield materializer(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows shared by several writes. Lost cache blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
