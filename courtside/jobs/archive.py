"""Jobs that keep the play archive and season totals in sync with new crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number, struct, when
from pyspark.sql.types import StructType

from courtside.functions.keys import season_key
from courtside.functions.measures import points
from courtside.operators import recrawls
from courtside.operators.seasons import PLAYER_SEASON_KEYS, player_season_totals
from courtside.scaling.games import distinct_plays, split_oversized_games
from courtside.scaling.sizes import broadcast_if_small
from courtside.sinks.table import StoredTable
from courtside.sources.tables import SCHEMAS
from courtside.storage import materialize, create_empty_df, scratch

TOTAL_COLUMNS = ["games", "points", "rebounds", "assists", "turnovers"]


def compact_archive(plays: DataFrame, target: str) -> DataFrame:
    """Write deduplicated, sorted plays partitioned by season, and return per-season stats of the written data."""
    sort_keys = ["season_key", "game_key", "seq"]
    input_counts = materialize(
        plays.groupBy(season_key()).agg(count("*").alias("rows_read"))
    )
    regular, oversized = split_oversized_games(
        plays.withColumn("season_key", season_key())
    )
    shuffle_input = (
        regular
        if oversized is None
        else regular.unionByName(oversized.dropDuplicates(sort_keys))
    )
    # A single range shuffle co-locates duplicates, orders the rows and splits a large season across files.
    compacted = (
        shuffle_input.repartitionByRange(*sort_keys)
        .withColumn(
            "copy_no", row_number().over(Window.partitionBy(*sort_keys).orderBy("seq"))
        )
        .filter(col("copy_no") < 2)
        .drop("copy_no")
    )
    table = StoredTable.like(compacted, f"{target}/plays", sort_keys[:1], sort_keys[1:])
    table.overwrite_partitions(compacted, shuffle=False)

    stats = (
        table.read()
        .groupBy("season_key")
        .agg(
            count_distinct("game_key").alias("n_games"),
            count("*").alias("n_plays"),
            F.sum(points()).alias("points"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    duplicate_count = (col("rows_read") - col("n_plays")).alias("repeats_dropped")
    return stats.join(input_counts, "season_key").select(
        *stats.columns[:3], duplicate_count, *stats.columns[3:]
    )


def log_archive(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that stores each game's latest log with its crawl id and timestamp."""
    empty_crawls = create_empty_df(
        spark, StructType.fromDDL(SCHEMAS["recrawled_plays"])
    )
    return StoredTable.by_game(
        empty_crawls.select(*recrawls.ARCHIVE_COLUMNS), f"{target}/log_archive", "seq"
    )


def merge_crawls(crawls: DataFrame, target: str) -> StoredTable:
    """Upsert the latest log for each crawled game, replacing the game's log in full.

    Stored logs are included in the comparison, so crawls can arrive out of order. The latest crawl is
    selected from ids and timestamps alone, so a stored log's plays are read only if it is still the latest.
    """
    archive = log_archive(crawls.sparkSession, target)
    with scratch(crawls.sparkSession) as checkpoint:
        incoming = checkpoint(recrawls.get_crawl_timestamps(crawls))
        game_keys = incoming.select("game_key")
        existing = checkpoint(
            recrawls.get_crawl_timestamps(archive.read_for_update(game_keys))
        )
        latest_ids = checkpoint(
            recrawls.get_latest_crawl_ids(existing.unionByName(incoming))
        )
        up_to_date_keys = latest_ids.intersect(
            existing.select(*latest_ids.columns)
        ).select("game_key")
        candidates = archive.read_for_update(up_to_date_keys).unionByName(
            crawls.select(*recrawls.ARCHIVE_COLUMNS)
        )
        archive.replace(
            recrawls.get_latest_logs(candidates, latest_ids, in_blocks=True),
            game_keys,
            shuffle=False,
        )
    return archive


def start_archive(plays: DataFrame, target: str) -> StoredTable:
    """Insert plays as the baseline log for each game not yet in the archive."""
    archive = log_archive(plays.sparkSession, target)
    existing_keys = (
        archive.read_for_update(plays.select("game_key")).select("game_key").distinct()
    )
    new_plays = plays.join(existing_keys, "game_key", "left_anti")
    archive.upsert(
        distinct_plays(recrawls.as_baseline_crawl(new_plays), in_blocks=True),
        ["game_key"],
        shuffle=False,
    )
    return archive


def _compute_season_totals(plays: DataFrame) -> DataFrame:
    return player_season_totals(plays).select(*PLAYER_SEASON_KEYS, *TOTAL_COLUMNS)


def _get_totals_table(totals: DataFrame, target: str) -> StoredTable:
    return StoredTable.like(
        totals,
        f"{target}/season_totals",
        PLAYER_SEASON_KEYS[:1],
        PLAYER_SEASON_KEYS[1:],
    )


def write_season_totals(plays: DataFrame, target: str) -> StoredTable:
    """Write player season totals, overwriting only the season partitions present in the result."""
    totals = _compute_season_totals(plays)
    table = _get_totals_table(totals, target)
    table.overwrite_partitions(totals)
    return table


def refresh_season_totals(
    plays: DataFrame, crawls: DataFrame, target: str
) -> DataFrame:
    """Update stored totals from the crawls and return every row with its ``outcome``.

    Only seasons with a re-crawled game are recomputed. The results are compared with the stored totals
    rather than applied as deltas, so a rerun never double-counts. Deleted rows are reported with zero totals.
    """
    seasons = crawls.select(season_key()).distinct()
    affected_plays = plays.select("*", season_key()).join(
        broadcast_if_small(seasons), "season_key", "left_semi"
    )
    new_totals = _compute_season_totals(recrawls.apply_crawls(affected_plays, crawls))
    table = _get_totals_table(new_totals, target)
    old_totals = table.read_for_update(seasons).select(
        *PLAYER_SEASON_KEYS, struct(*TOTAL_COLUMNS).alias("before")
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("games").isNull(), "deleted")
        .when(col("before") != struct(*TOTAL_COLUMNS), "updated")
    )
    diff = new_totals.join(old_totals, PLAYER_SEASON_KEYS, "full").select(
        *PLAYER_SEASON_KEYS, *TOTAL_COLUMNS, outcome.alias("outcome")
    )
    changes = materialize(diff.filter(col("outcome").isNotNull()))
    table.replace(
        changes.filter(col("outcome") != "deleted"), changes.select(*PLAYER_SEASON_KEYS)
    )

    report = changes.drop(*TOTAL_COLUMNS).join(table.read(), PLAYER_SEASON_KEYS, "full")
    return report.fillna("unchanged", ["outcome"]).fillna(0, TOTAL_COLUMNS)
