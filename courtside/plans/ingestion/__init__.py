"""Ingestion queries that turn the crawl manifest and stored pages into plays and box-score lines."""

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs import seasons
from courtside.operators import crawl, pages
from courtside.sources.tables import read_table, read_tables
from courtside.storage import new_folder_path
from courtside.vocabulary import BOXSCORE_TAB


def _read_current_fetches(game_pages: DataFrame) -> DataFrame:
    return pages.current_fetches(pages.read_pages(game_pages))


def game_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and URL of every game to crawl."""
    return crawl.game_manifest(read_table(spark, data_dir, "seasons"))


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the current stored fetch for each box score and each period of commentary."""
    return crawl.current_pages(read_table(spark, data_dir, "game_pages"))


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages still to be fetched, so an interrupted crawl can resume."""
    return crawl.crawl_backlog(*read_tables(spark, data_dir, "seasons", "game_pages"))


def page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams and date from every current page."""
    return pages.page_headers(
        _read_current_fetches(read_table(spark, data_dir, "game_pages"))
    )


def page_commentary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of every current commentary page, in page order."""
    cells = pages.commentary_cells(
        _read_current_fetches(
            crawl.period_pages(read_table(spark, data_dir, "game_pages"))
        )
    )
    return cells.select(
        "game_key", "period", "cell_pos", "n_items", "home_text", "clock", "away_text"
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of the four tables on every current box-score page, with spans expanded."""
    game_pages = read_table(spark, data_dir, "game_pages")
    return pages.table_cells(
        pages.table_rows(
            _read_current_fetches(game_pages.filter(game_pages["tab"] == BOXSCORE_TAB))
        )
    )
