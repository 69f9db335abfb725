"""Data quality queries for unparseable, inconsistent or changed records."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import recrawls
from courtside.operators.crawl import game_manifest, extract_for_games
from courtside.operators.pages import current_fetches, read_pages
from courtside.sources.tables import read_table, read_tables
from courtside.storage import materialize, new_folder_path, stored


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's latest crawl with its archived log and return the additions and removals."""
    return recrawls.recrawl_changes(
        *read_tables(spark, data_dir, "plays", "recrawled_plays")
    )
