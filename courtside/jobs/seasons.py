"""Jobs that build and publish season tables from stored box-score pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from courtside.operators import box_scores
from courtside.operators.audits import page_rejects
from courtside.operators.crawl import game_manifest, page_scan
from courtside.operators.pages import current_fetches, read_pages
from courtside.sinks.quarantine import quarantine
from courtside.sinks.table import StoredTable
from courtside.storage import materialize, stored
from courtside.vocabulary import BOXSCORE_TAB, ROSTER_SIZE


def build_season_player_lines(
    seasons: DataFrame, pages: DataFrame, target: str, strict: bool = False
) -> DataFrame:
    """Return player stat lines for all listed games, quarantining pages with a missing header or table."""
    fetches = materialize(
        page_scan(pages, game_manifest(seasons), BOXSCORE_TAB, read_pages)
    )
    quarantine(page_rejects(fetches), fetches, target, "boxscore_pages", strict)
    return box_scores.page_lines(current_fetches(fetches))


def publish_seasons(
    seasons: DataFrame,
    pages: DataFrame,
    target: str,
    roster_size: int = ROSTER_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Publish complete seasons and return a completeness report for every listed season.

    Each complete season is replaced in full, partitioned by season key and label. A season with too few
    or too many player lines is skipped, leaving its stored data unchanged.
    """
    with stored(
        box_scores.with_all_stats(
            build_season_player_lines(seasons, pages, target, strict)
        )
    ) as lines:
        checks = materialize(box_scores.season_complete(lines, seasons, roster_size))
        complete_seasons = checks.filter("complete").select("season_key")
        table = StoredTable.like(
            lines,
            f"{target}/season_box_scores",
            ["season_key", "season"],
            box_scores.LINE,
        )
        table.replace(
            lines.join(complete_seasons, "season_key", "left_semi"), complete_seasons
        )
    stored_counts = (
        table.read().groupBy("season_key").agg(count("*").alias("stored_rows"))
    )
    report = checks.withColumnRenamed("complete", "published").join(
        stored_counts, "season_key", "left"
    )
    return report.fillna(0, ["stored_rows"])
