"""Streaming queries that update reports as plays arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.shooting import report_columns
from courtside.operators import feed
from courtside.operators.on_court import TEAM_SCOPE_KEYS, court_status
from courtside.operators.summaries import period_subtotals, partial_team_totals
from courtside.session import default_settings
from courtside.sinks.table import StoredTable
from courtside.storage import create_empty_df, stored
from courtside.streaming.journal import Journal
from courtside.streaming.runner import LiveTable, start

_PLAY_KEYS = ["game_key", "seq"]

# Use small partitions: each write task sorts all its rows, and Spark's 64 MB default holds millions of plays.
_BATCH_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def _recompute_games(
    plays: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    table_name: str,
    interval: str | None,
) -> LiveTable:
    """Rerun ``transform`` on the games in each batch, for results that a late play can reorder."""
    journal = Journal(plays, target)
    table = StoredTable.by_game(
        transform(create_empty_df(plays.sparkSession, plays.schema)),
        f"{target}/{table_name}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with default_settings(batch_df.sparkSession, _BATCH_SETTINGS):
            table.replace(
                transform(journal.with_earlier_rows(batch_df)),
                batch_df.select("game_key"),
            )
            journal.record(batch_df, batch_id)

    return LiveTable(start(plays, process_batch, target, interval), table.read)


def live_team_summary(
    plays: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain each team's box score per period and in total. ``last_seq`` is the last play included."""
    partials = partial_team_totals(plays)
    merge_keys = ["game_key", "period", "team", "seq_block"]

    def build_summary(game_partials: DataFrame) -> DataFrame:
        totals = period_subtotals(
            game_partials, ["team"], F.max("last_seq").alias("last_seq")
        )
        return totals.select(*TEAM_SCOPE_KEYS, *report_columns(), "last_seq")

    partials_table = StoredTable.by_game(partials, f"{target}/tallies")
    summary_table = StoredTable.by_game(
        build_summary(partials), f"{target}/team_summary", "scope", "team"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stored(batch_df) as updates:
            # Upsert the summary first, to avoid reading newly written partial totals back from one file per block.
            unchanged = partials_table.read_for_update(updates.select("game_key")).join(
                updates, merge_keys, "left_anti"
            )
            summary_table.upsert(
                build_summary(updates.unionByName(unchanged).repartition("game_key")),
                TEAM_SCOPE_KEYS,
            )
            partials_table.upsert(updates, merge_keys)

    return LiveTable(
        start(partials, process_batch, target, interval), summary_table.read
    )


def live_plus_minus(
    plays: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Maintain each player's game plus-minus and on-court status. A late substitution reattributes earlier scores."""
    projected = plays.select(*_PLAY_KEYS, "clock", "team", "player", "action", "sub")
    return _recompute_games(projected, court_status, target, "plus_minus", interval)


def live_feed_activity(
    plays: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Count plays, live games, points and invalid clocks per season in five-minute windows.

    State and stored counts are keyed by game and aggregated on read, so a busy season does not become a hot key.
    """
    partials = feed.partial_activity_counts(plays)
    merge_keys = ["game_key", "window_start", "seq_block"]
    partials_table = StoredTable.by_game(partials, f"{target}/tallies", "window_start")
    query = start(
        partials,
        lambda batch_df, _: partials_table.upsert(batch_df, merge_keys),
        target,
        interval,
    )
    return LiveTable(query, lambda: feed.season_activity(partials_table.read()))


def live_feed_sessions(
    plays: DataFrame, target: str, interval: str | None = None
) -> LiveTable:
    """Sessionize each game's plays by logging time. A late play may merge two sessions."""
    return _recompute_games(
        plays.select(*_PLAY_KEYS, "logged_at"),
        feed.feed_sessions,
        target,
        "sessions",
        interval,
    )
