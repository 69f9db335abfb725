"""A partitioned Parquet table whose rows can be replaced by key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from courtside import storage
from courtside.functions.keys import GAME_BLOCK_COLUMN, game_block
from courtside.session import default_settings
from courtside.settings import ROWS_PER_TASK

_MAX_NAMED_FOLDERS = 5000
_STAGING = "_staging"
_READY = "_READY"
_APPLIED = "_APPLIED"
_EMPTIED = "_emptied"

# Creating a file costs more than writing its rows, so even small writes are spread across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# Spark packs files into tasks by byte size, which is a poor estimate of how many rows a task has to sort.
_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}

# A write falls back to a shuffle if it would produce more than this multiple of the necessary file count.
_MAX_SCATTER = 3


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table updated by dynamic partition overwrite. Any Parquet reader can read it.

    An update lists, reads and rewrites only the partitions containing its keys, so the keys must determine the
    first partition column. ``GAME_BLOCK_COLUMN`` is derived from ``game_key`` and is not part of ``schema``.
    Pass ``shuffle=False`` for rows that are already clustered; existing rows in the same partitions then
    also skip the shuffle, unless that would produce too many files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str]

    @classmethod
    def like(
        cls,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ) -> "StoredTable":
        return cls(df.sparkSession, path, df.schema, partition_by, sort_by)

    @classmethod
    def by_game(cls, df: DataFrame, path: str, *sort_within_game: str) -> "StoredTable":
        """Define a table partitioned by blocks of up to 1,000 games, which bounds the rewrite when one game changes."""
        return cls.like(df, path, [GAME_BLOCK_COLUMN], ["game_key", *sort_within_game])

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, which is empty if never written. Interrupted updates that were fully staged are included."""
        existing_df = self._scan()
        for staging_dir in self._stopped_updates():
            staged_df, replaced_partitions = self._staged(staging_dir)
            partitions = (
                staged_df.select(self._place())
                .union(replaced_partitions.select(self._place()))
                .distinct()
            )
            existing_df = (
                existing_df.select("*", self._place())
                .join(partitions, "_place", "left_anti")
                .drop("_place")
            )
            existing_df = existing_df.unionByName(staged_df)
        return existing_df.select(*self.schema.names)

    def last_number(self) -> int:
        """Return the highest value of a 1-based partition counter, including empty partitions, or 0 if there are none."""
        name_parts = (
            child.rpartition("/")[2].partition("=")
            for child in storage.children(self.spark, self.path)
        )
        return max(
            (
                int(value)
                for column, _, value in name_parts
                if column == self.partition_by[0]
            ),
            default=0,
        )

    def read_for_update(self, keys: DataFrame) -> DataFrame:
        """Complete any interrupted updates, then return the rows that match ``keys``."""
        if not self.exists():
            return storage.create_empty_df(self.spark, self.schema)
        self._finish_stopped_updates()
        keys = self._placed(keys.distinct())
        return (
            self._scan_folders_of(keys)
            .join(keys, keys.columns, "left_semi")
            .select(*self.schema.names)
        )

    def append(
        self, df: DataFrame, compact: bool = False, shuffle: bool = True
    ) -> None:
        """Append rows as new files. With ``compact``, rewrite their partitions instead, merging small files."""
        if compact and self.exists():
            self._update(
                df, lambda staged_df: staged_df.select(self.partition_by[0]).limit(0)
            )
            return
        self._finish_stopped_updates()
        if shuffle:
            self._write(df, "append")
            return
        # An input partition may hold millions of rows, so split them into smaller files before sorting.
        with storage.temporary_folder(self.spark) as temp_dir:
            df.write.option("maxRecordsPerFile", self._rows_per_copy()).parquet(
                f"{temp_dir}/rows"
            )
            self._copy(
                self.spark.read.schema(df.schema).parquet(f"{temp_dir}/rows"),
                "append",
                shuffle=False,
            )

    def overwrite_partitions(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in ``df``. Pass ``shuffle=False`` if it is already clustered."""
        self._finish_stopped_updates()
        self._write(df, "overwrite", shuffle)

    def replace(self, df: DataFrame, keys: DataFrame, shuffle: bool = True) -> None:
        """Delete the existing rows that match ``keys`` on its columns, and insert ``df``."""
        self._update(df, lambda _: keys, shuffle)

    def upsert(self, df: DataFrame, key: Sequence[str], shuffle: bool = True) -> None:
        """Insert ``df``, replacing existing rows with the same key."""
        self._update(df, lambda staged_df: staged_df.select(*key), shuffle)

    def _update(
        self,
        df: DataFrame,
        get_keys: Callable[[DataFrame], DataFrame],
        shuffle: bool = True,
    ) -> None:
        """Rewrite the affected partitions, computing ``df`` once.

        The new partition contents are staged first, so an interrupted update loses no data and
        is completed by the next one.
        """
        if not self.exists():
            self._write(df, "overwrite", shuffle)
            return
        self._finish_stopped_updates()
        write_options = {} if shuffle else {"maxRecordsPerFile": self._rows_per_copy()}
        with storage.temporary_folder(
            self.spark, f"{self.path}/{_STAGING}"
        ) as staging_dir:
            self._placed(df).to(self._stored_schema()).write.options(
                **write_options
            ).parquet(f"{staging_dir}/rows")
            new_df = self.spark.read.schema(self._stored_schema()).parquet(
                f"{staging_dir}/rows"
            )
            keys = storage.materialize(
                self._placed(get_keys(new_df).distinct()), staging_dir
            )
            existing_df = self._scan_folders_of(
                new_df.unionByName(keys, allowMissingColumns=True)
            ).select("*", self._place())
            matched_df = existing_df.join(keys, keys.columns, "left_semi")
            partitions = (
                matched_df.select("_place")
                .union(new_df.select(self._place()))
                .distinct()
            )
            partitions.select("_place.*").write.parquet(f"{staging_dir}/places")
            affected_df = existing_df.join(
                self._staged(staging_dir)[1].select(self._place()),
                "_place",
                "left_semi",
            )
            retained_df = affected_df.join(keys, keys.columns, "left_anti").to(
                new_df.schema
            )
            retained_df.write.options(**write_options).mode("append").parquet(
                f"{staging_dir}/rows"
            )
            storage.touch(self.spark, f"{staging_dir}/{_READY}")
            self._apply(staging_dir, shuffle)

    def _staged(self, staging_dir: str) -> tuple[DataFrame, DataFrame]:
        """Return an update's staged rows and the partitions it replaces."""
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(f"{staging_dir}/rows"), reader.parquet(
            f"{staging_dir}/places"
        ).select(*self.partition_by)

    def _apply(self, staging_dir: str, shuffle: bool = True) -> None:
        staged_df, partitions = self._staged(staging_dir)
        self._copy(staged_df, "overwrite", shuffle)
        self._empty(
            partitions.subtract(staged_df.select(*self.partition_by).distinct())
        )
        storage.rename(
            self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_APPLIED}"
        )

    def _empty(self, partitions: DataFrame) -> None:
        """Truncate any number of partitions in two writes.

        Spark only overwrites a partition that receives a file, so each gets a marker file named so that readers
        skip it. One also gets an empty Parquet file, so readers can infer the schema if no other file is left.
        """
        if (first_partition := partitions.first()) is None:
            return
        marker_writer = (
            partitions.withColumn("_note", lit(""))
            .write.partitionBy(*self.partition_by)
            .mode("overwrite")
        )
        marker_writer.options(
            **{
                "partitionOverwriteMode": "dynamic",
                "mapreduce.output.basename": _EMPTIED,
            }
        ).text(self.path)
        empty_df = storage.create_empty_df(self.spark, self._stored_schema()).drop(
            *self.partition_by
        )
        empty_df.write.mode("append").parquet(self._folder(first_partition))

    def _stopped_updates(self) -> list[str]:
        staging_dirs = storage.children(self.spark, f"{self.path}/{_STAGING}")
        return [
            staging_dir
            for staging_dir in staging_dirs
            if storage.exists(self.spark, f"{staging_dir}/{_READY}")
        ]

    def _finish_stopped_updates(self) -> None:
        for staging_dir in self._stopped_updates():
            self._apply(staging_dir)

    def _copy(self, df: DataFrame, mode: str, shuffle: bool) -> None:
        """Write a file-backed DataFrame. Without ``shuffle``, copy one file per task if the files are already clustered."""
        if not shuffle:
            with default_settings(df.sparkSession, _FILE_PER_TASK_SETTINGS):
                if self._is_clustered(df):
                    self._write(df, mode, shuffle=False)
                    return
        self._write(df, mode)

    def _rows_per_copy(self) -> int:
        """Return half the usual rows per task, since a copy task holds a reader and a writer as well as its sort."""
        return math.ceil(ROWS_PER_TASK.of(self.spark) / 2)

    def _is_clustered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle keeps rows per task and the output file count within limits."""
        output_files = (
            self._placed(df)
            .groupBy(spark_partition_id().alias("_task"), self._place())
            .count()
        )
        file_stats = output_files.withColumn(
            "_in_task", F.sum("count").over(Window.partitionBy("_task"))
        )
        aggregates = (
            count("*"),
            count_distinct("_place"),
            F.sum("count"),
            F.max("_in_task"),
        )
        n_files, n_partitions, n_rows, max_task_rows = file_stats.agg(
            *aggregates
        ).first()
        limit = self._rows_per_copy()
        return (
            n_files > 0
            and max_task_rows <= limit
            and n_files <= _MAX_SCATTER * (n_partitions + n_rows / limit)
        )

    def _write(self, df: DataFrame, mode: str, shuffle: bool = True) -> None:
        df = self._placed(df).to(self._stored_schema())
        if shuffle:
            df = self._clustered(df)
        writer = df.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        ).write.partitionBy(*self.partition_by)
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
                self.path
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Shuffle so that a small partition gets one file and, where possible, a large one is split across tasks.

        Stateful streaming batches run without adaptive query execution, so Spark ignores the rebalance hint there.
        """
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", *self.partition_by)
        return df.repartition(*self.partition_by)

    def _stored_schema(self) -> StructType:
        schema = self.schema.toNullable()
        return (
            schema.add(GAME_BLOCK_COLUMN, "string")
            if GAME_BLOCK_COLUMN in self.partition_by
            else schema
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        needs_block = (
            GAME_BLOCK_COLUMN in self.partition_by
            and "game_key" in df.columns
            and GAME_BLOCK_COLUMN not in df.columns
        )
        return df.withColumn(GAME_BLOCK_COLUMN, game_block()) if needs_block else df

    def _place(self) -> Column:
        """Return the partition columns as a struct, for use as a null-safe join key."""
        return struct(*self.partition_by).alias("_place")

    def _folder(self, partition_values: Sequence) -> str:
        return "/".join(
            [
                self.path,
                *map(storage.partition_name, self.partition_by, partition_values),
            ]
        )

    def _scan(self, folders: Sequence[str] | None = None) -> DataFrame:
        existing_paths = [
            path
            for path in ([self.path] if folders is None else folders)
            if storage.exists(self.spark, path)
        ]
        if not existing_paths:
            return storage.create_empty_df(self.spark, self._stored_schema())
        with storage.bulk_file_listing(self.spark):
            df = (
                self.spark.read.schema(self._stored_schema())
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        # Partition paths do not distinguish empty strings from nulls, and these keys are never null.
        non_null_keys = {GAME_BLOCK_COLUMN, "season_key"}.intersection(
            self.partition_by
        )
        return df.withColumns(
            {key: when(isnull(key), "").otherwise(col(key)) for key in non_null_keys}
        )

    def _scan_folders_of(self, df: DataFrame) -> DataFrame:
        """Scan the top-level partitions present in ``df``, or the whole table if there are too many."""
        partitions = (
            df.select(self.partition_by[0]).distinct().take(_MAX_NAMED_FOLDERS + 1)
        )
        return self._scan(
            list(map(self._folder, partitions))
            if len(partitions) <= _MAX_NAMED_FOLDERS
            else None
        )


def overwrite_games(
    df: DataFrame, games: DataFrame, path: str, *sort_within_game: str
) -> StoredTable:
    """Replace all stored rows for ``games`` with ``df``. Any of those games with no rows in ``df`` is deleted."""
    table = StoredTable.by_game(df, path, *sort_within_game)
    table.replace(df, games.select("game_key"))
    return table
