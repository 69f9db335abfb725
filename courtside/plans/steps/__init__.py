"""Intermediate stages of the larger jobs, exposed as tables for debugging and tracing results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from courtside.operators import crawl, on_court, pages, seasons
from courtside.scaling.games import distinct_plays
from courtside.sources.tables import read_table, read_tables
from courtside.storage import materialize
from courtside.vocabulary import BOXSCORE_TAB, LOG_HEADERS


def _select_load_status(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "page_id", "game_key", "period", "fetched_at", crawl.is_loaded().alias("loaded")
    )


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every box-score fetch for games in the manifest."""
    game_pages, listed_seasons = read_tables(spark, data_dir, "game_pages", "seasons")
    fetches = crawl.page_scan(
        game_pages,
        crawl.game_manifest(listed_seasons),
        BOXSCORE_TAB,
        _select_load_status,
    )
    return fetches.select("page_id", "game_key", "fetched_at", "loaded")


def period_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every commentary fetch for a quarter or overtime."""
    return _select_load_status(
        crawl.period_pages(read_table(spark, data_dir, "game_pages"))
    )


def scope_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with at least one play, per period and per game."""
    return on_court.scope_roster(read_table(spark, data_dir, "plays"))


def sub_clock_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IN and OUT substitution totals, for diagnosing negative or missing playing times."""
    return on_court.sub_clock_sums(read_table(spark, data_dir, "plays"))


def shooting_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric values used to build each player's season shooting labels."""
    return seasons.shooting_splits(read_table(spark, data_dir, "plays"))
