"""Jobs that publish the event log from stored commentary pages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from courtside.operators.audits import page_rejects
from courtside.operators.crawl import extract_for_games, period_pages
from courtside.operators.event_log import play_by_play
from courtside.operators.pages import current_fetches, read_pages
from courtside.operators.sheets import derive_measures
from courtside.sinks.quarantine import quarantine
from courtside.sinks.table import GAME_BLOCK_COLUMN, StoredTable
from courtside.storage import scratch, stored, touch

_LEDGER_SCHEMA = "game_key string, page_id long, used boolean, run_no int"


class PublishedLog(NamedTuple):
    """The event log table and the ledger that tracks which pages each run processed and used."""

    log: StoredTable
    ledger: StoredTable

    def games(self) -> DataFrame:
        """Summarize each published game: the run that last wrote it, its log size and its total points."""
        latest_runs = (
            self.ledger.read()
            .filter("used")
            .groupBy("game_key")
            .agg(F.max("run_no").alias("written_by"))
        )
        game_stats = (
            derive_measures(self.log.read())
            .groupBy("game_key")
            .agg(
                count("*").alias("n_plays"),
                count_distinct("period").alias("n_periods"),
                F.max("seq").alias("last_seq"),
                F.sum("points").alias("points"),
            )
        )
        return latest_runs.join(game_stats, "game_key")


def _write_log(current_pages: DataFrame, target: str) -> StoredTable:
    log = play_by_play(current_pages)
    table = StoredTable.like(
        log,
        f"{target}/event_log",
        [GAME_BLOCK_COLUMN, "game_date"],
        ["game_key", "seq"],
    )
    table.replace(log, current_pages.select("game_key"))
    return table


def publish_event_log(
    pages: DataFrame,
    target: str,
    game_keys: Sequence[str] | None = None,
    overtime: bool = True,
    strict: bool = False,
) -> StoredTable:
    """Publish the event log for every game with a loaded commentary page, or only for ``game_keys``.

    The log is partitioned by game block and date, and sorted by game within each partition. Each
    game is replaced in full, even if it now has fewer plays or a different date; only its own block
    is scanned for the old rows. Other games are unchanged. Invalid pages and cells are quarantined,
    or, in ``strict`` mode, fail the run before anything is written.
    """
    pages = period_pages(pages, overtime)
    if game_keys is not None:
        pages = pages.filter(col("game_key").isin(list(game_keys)))
    with stored(read_pages(pages)) as fetches:
        quarantine(page_rejects(fetches), fetches, target, "commentary_pages", strict)
        return _write_log(current_fetches(fetches), target)


def update_event_log(
    pages: DataFrame, target: str, strict: bool = False
) -> PublishedLog:
    """Run the nightly incremental update, republishing only games with an unprocessed current page.

    ``pages`` must be the full page store, since rebuilding a game also needs its older pages. The ledger
    is written last, so an interrupted run can safely be retried. Every completed run gets a run number.
    """
    spark = pages.sparkSession
    pages = period_pages(pages)
    ledger = StoredTable(
        spark,
        f"{target}/ledger",
        StructType.fromDDL(_LEDGER_SCHEMA),
        ["run_no"],
        ["game_key", "page_id"],
    )
    run_no = ledger.last_number() + 1
    with scratch(spark) as checkpoint:
        new_pages = checkpoint(
            pages.select("game_key", "page_id").join(
                ledger.read(), "page_id", "left_anti"
            )
        )
        fetches = checkpoint(
            extract_for_games(
                pages, new_pages.select("game_key").distinct(), read_pages
            )
        )
        quarantine(page_rejects(fetches), fetches, target, "commentary_pages", strict)
        current_pages = current_fetches(fetches)
        changed_pages = current_pages.select("game_key", "page_id").join(
            new_pages.select("page_id"), "page_id"
        )
        used_pages = current_pages.join(changed_pages, "game_key", "left_semi")
        log = _write_log(used_pages, target)

        page_usage = new_pages.withColumn("used", lit(False)).union(
            used_pages.select(*new_pages.columns, lit(True))
        )
        entries = page_usage.groupBy("game_key", "page_id").agg(
            F.max("used").alias("used")
        )
        ledger.overwrite_partitions(entries.withColumn("run_no", lit(run_no)))
    touch(spark, f"{ledger.path}/run_no={run_no}/_FINISHED")
    return PublishedLog(log, ledger)
