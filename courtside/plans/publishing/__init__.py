"""Queries that run a write job and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, size

from courtside.jobs import archive, event_log, seasons
from courtside.sources.tables import read_table, read_tables
from courtside.storage import new_folder_path


def _serialize_records(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"n_fields": size("fields"), "line_text": concat_ws("|", "fields")}
    ).drop("fields")


def event_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every game's event log from its commentary pages, publish it by date and return the result."""
    return event_log.publish_event_log(
        read_table(spark, data_dir, "game_pages"), new_folder_path(spark, "log")
    ).read()


def season_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seasons that pass the completeness check and return the check result for every listed season."""
    return seasons.publish_seasons(
        *read_tables(spark, data_dir, "seasons", "game_pages"),
        new_folder_path(spark, "seasons")
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the play archive sorted and deduplicated, and return a summary per season."""
    return archive.compact_archive(
        read_table(spark, data_dir, "plays"), new_folder_path(spark, "archive")
    )


def event_log_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each game's archived log with its latest crawl and return the updated archive."""
    plays, crawls = read_tables(spark, data_dir, "plays", "recrawled_plays")
    output_path = new_folder_path(spark, "archive")
    archive.start_archive(plays, output_path)
    return archive.merge_crawls(crawls, output_path).read().drop("crawled_at")


def season_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored player season totals from re-crawls and return each row with its change type."""
    plays, crawls = read_tables(spark, data_dir, "plays", "recrawled_plays")
    output_path = new_folder_path(spark, "totals")
    archive.write_season_totals(plays, output_path)
    return archive.refresh_season_totals(plays, crawls, output_path)
