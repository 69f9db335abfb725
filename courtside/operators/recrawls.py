"""Apply and compare game recrawls, each of which is a full snapshot of the game's log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from courtside.functions.measures import points
from courtside.scaling.games import distinct_plays
from courtside.scaling.sizes import broadcast_if_small
from courtside.sources.tables import PLAY_CONTENT_COLUMNS
from courtside.storage import materialize

ARCHIVE_COLUMNS = ["game_key", "seq", *PLAY_CONTENT_COLUMNS, "crawl_id", "crawled_at"]


def as_baseline_crawl(plays: DataFrame) -> DataFrame:
    """Convert archived plays to a baseline crawl whose null id and timestamp sort before any other crawl."""
    null_metadata = {
        "crawl_id": lit(None).cast("long"),
        "crawled_at": lit(None).cast("timestamp"),
    }
    return plays.withColumns(null_metadata).select(*ARCHIVE_COLUMNS)


def get_crawl_timestamps(crawls: DataFrame) -> DataFrame:
    """Return the latest ``crawled_at`` for each game and crawl."""
    return crawls.groupBy("game_key", "crawl_id").agg(
        F.max("crawled_at").alias("crawled_at")
    )


def get_latest_crawl_ids(crawls: DataFrame) -> DataFrame:
    """Return each game's latest ``crawl_id`` by ``crawled_at``, breaking ties by the highest id."""
    timestamps = get_crawl_timestamps(crawls)
    return timestamps.groupBy("game_key").agg(
        F.max(struct("crawled_at", "crawl_id"))["crawl_id"].alias("crawl_id")
    )


def get_latest_logs(
    crawls: DataFrame, latest_ids: DataFrame | None = None, in_blocks: bool = False
) -> DataFrame:
    """Return each game's latest crawl, deduplicated. Pass ``latest_ids`` to reuse a ``get_latest_crawl_ids`` result."""
    latest = (get_latest_crawl_ids(crawls) if latest_ids is None else latest_ids).toDF(
        "newest_game", "newest_id"
    )
    is_latest = (col("game_key") == col("newest_game")) & col("crawl_id").eqNullSafe(
        col("newest_id")
    )
    return distinct_plays(
        crawls.select(*ARCHIVE_COLUMNS).join(latest, is_latest, "left_semi"),
        in_blocks=in_blocks,
    )


def apply_crawls(plays: DataFrame, crawls: DataFrame) -> DataFrame:
    """Replace the plays of each recrawled game with its latest crawl. Other games pass through unchanged."""
    unchanged = as_baseline_crawl(plays).join(
        crawls.select("game_key").distinct(), "game_key", "left_anti"
    )
    return unchanged.unionByName(get_latest_logs(crawls))


def recrawl_changes(plays: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the plays whose counts differ between the archive and each game's latest crawl, ignoring order."""
    old_plays = distinct_plays(
        plays.join(
            broadcast_if_small(materialize(get_latest_crawl_ids(crawls))), "game_key"
        )
    )
    keys = ["game_key", *PLAY_CONTENT_COLUMNS, "crawl_id"]
    combined = old_plays.select(*keys, lit(False).alias("is_new")).union(
        get_latest_logs(crawls).select(*keys, lit(True))
    )
    return (
        combined.groupBy(*keys)
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )


def summarize_archived_games(archive: DataFrame) -> DataFrame:
    """Return the source crawl, play count, last ``seq`` and total points of each archived game."""
    return archive.groupBy("game_key", "crawl_id").agg(
        count("*").alias("n_plays"),
        F.max("seq").alias("last_seq"),
        F.sum(points()).alias("points"),
    )
