"""Queries that run a stream until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.archive import start_archive
from courtside.operators.recrawls import summarize_archived_games
from courtside.sources.tables import read_table, stream_table
from courtside.storage import new_folder_path
from courtside.streaming import ingest, live


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the plays from each period's latest page as pages arrive."""
    return ingest.ingest_pages(
        stream_table(spark, data_dir, "game_pages"), new_folder_path(spark, "stream")
    ).wait()


def stream_commentary_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays exactly once as commentary cells arrive."""
    cells = stream_table(spark, data_dir, "commentary_cells")
    games = read_table(spark, data_dir, "games")
    return ingest.ingest_commentary(
        cells, games, new_folder_path(spark, "stream")
    ).wait()


def stream_box_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build official player box-score lines by joining roster and stats rows as they arrive."""
    lines = ingest.ingest_box_rows(
        stream_table(spark, data_dir, "box_rows"), new_folder_path(spark, "stream")
    ).wait()
    flag_columns = ["has_roster", "has_stats"]
    value_columns = ["starting", "jersey_no", "player", "stat_min", "stat_pts"]
    return lines.select("game_key", "side", "row_pos", *flag_columns, *value_columns)


def stream_recrawl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of re-crawls into the log archive and return a summary per game."""
    output_path = new_folder_path(spark, "stream")
    start_archive(read_table(spark, data_dir, "plays"), output_path)
    return summarize_archived_games(
        ingest.ingest_crawls(
            stream_table(spark, data_dir, "recrawled_plays"), output_path
        ).wait()
    )


def stream_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update team box scores as plays arrive."""
    return live.live_team_summary(
        stream_table(spark, data_dir, "plays"), new_folder_path(spark, "stream")
    ).wait()


def stream_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain player plus-minus and on-court status, correcting for late-arriving plays."""
    return live.live_plus_minus(
        stream_table(spark, data_dir, "plays"), new_folder_path(spark, "stream")
    ).wait()


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, live games, points and invalid clock values per season in five-minute windows."""
    return live.live_feed_activity(
        stream_table(spark, data_dir, "plays"), new_folder_path(spark, "stream")
    ).wait()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each game's feed into sessions of continuous activity to identify breaks and outages."""
    return live.live_feed_sessions(
        stream_table(spark, data_dir, "plays"), new_folder_path(spark, "stream")
    ).wait()
