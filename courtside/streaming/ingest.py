"""Streaming ingestion of pages, commentary cells, box score rows and crawls into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from courtside.functions.measures import points
from courtside.jobs.archive import log_archive, merge_crawls
from courtside.operators import box_scores, commentary
from courtside.operators.audits import page_rejects
from courtside.operators.crawl import VIEW_KEYS, fetch_version, period_pages
from courtside.operators.event_log import page_messages
from courtside.operators.pages import current_fetches, read_pages
from courtside.sinks.table import StoredTable
from courtside.storage import create_empty_df, scratch, stored
from courtside.streaming.journal import Journal
from courtside.streaming.runner import LiveTable, start


def ingest_pages(
    pages: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain a table of plays from each period's latest loaded page. A newer page replaces the whole period."""
    empty_fetches = read_pages(create_empty_df(pages.sparkSession, pages.schema))

    def extract_plays(fetches: DataFrame) -> DataFrame:
        return page_messages(fetches).drop("date_text")

    def extract_versions(fetches: DataFrame) -> DataFrame:
        return fetches.select(*VIEW_KEYS, fetch_version().alias("version"))

    plays = StoredTable.by_game(
        extract_plays(empty_fetches), f"{target}/plays", "period", "cell_pos"
    )
    versions = StoredTable.by_game(
        extract_versions(empty_fetches), f"{target}/versions"
    )
    rejects = StoredTable.by_game(page_rejects(empty_fetches), f"{target}/quarantine")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            fetches = materialize(read_pages(batch_df))
            rejects.upsert(page_rejects(fetches), ["game_key", "page_id"])
            joined = current_fetches(fetches).join(
                versions.read_for_update(fetches.select(*VIEW_KEYS)), VIEW_KEYS, "left"
            )
            updates = materialize(
                joined.filter(
                    col("version").isNull() | (fetch_version() > col("version"))
                )
            )
            plays.replace(
                extract_plays(updates),
                updates.select("game_key", col("view_name").alias("period")),
            )
            # Upsert versions last, so a batch that fails before this point is reapplied on retry.
            versions.upsert(extract_versions(updates), VIEW_KEYS)

    return LiveTable(
        start(period_pages(pages), process_batch, target, interval), plays.read
    )


def ingest_commentary(
    cells: DataFrame, games: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Append the play from each new commentary cell exactly once. ``games`` is a static lookup table."""
    parsed_cells = commentary.read_cells(
        commentary.with_teams(cells.dropDuplicates(commentary.CELL), games)
    )

    def build_outputs(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        plays = commentary.accepted_cells(batch_df).select(
            *commentary.CELL, *commentary.MESSAGE_FIELDS
        )
        outputs = {
            "plays": plays.withColumn("points", points()),
            "quarantine": commentary.rejected_cells(batch_df),
        }
        return {
            name: df.withColumn("batch_no", lit(batch_id).cast("long"))
            for name, df in outputs.items()
        }

    tables = {
        name: StoredTable.like(df, f"{target}/{name}", ["batch_no"], commentary.CELL)
        for name, df in build_outputs(parsed_cells, 0).items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch writes to its own partition, so a retry overwrites only that batch's output.
        with stored(batch_df) as new_cells:
            for name, df in build_outputs(new_cells, batch_id).items():
                tables[name].overwrite_partitions(df)

    return LiveTable(
        start(parsed_cells, process_batch, target, interval),
        lambda: tables["plays"].read().drop("batch_no"),
    )


def ingest_box_rows(
    rows: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain a table of player lines as roster and stat rows arrive. Lines identified as footers are deleted."""
    lines = box_scores.zip_roster_stats(rows)
    columns = [*box_scores.LINE, "has_roster", "has_stats", *box_scores.cell_columns()]
    table = StoredTable.by_game(
        lines.select(columns), f"{target}/box_lines", "side", "row_pos"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stored(batch_df) as updates:
            table.replace(
                box_scores.drop_total_rows(updates).select(columns),
                updates.select(*box_scores.LINE),
            )

    return LiveTable(start(lines, process_batch, target, interval), table.read)


def ingest_crawls(
    crawls: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Merge the latest crawl of each game into the log archive.

    All crawled rows are journaled, since a late row can make a previously superseded crawl the latest.
    A crawl's rows usually arrive together, so the journal write shuffles a batch only if they are scattered.
    """
    journal = Journal(crawls, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_crawls(journal.with_earlier_rows(batch_df), target)
        journal.record(batch_df, batch_id, shuffle=False)

    return LiveTable(
        start(crawls, process_batch, target, interval),
        log_archive(crawls.sparkSession, target).read,
    )
