"""Feed health metrics: the volume and continuity of play logging."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, unix_micros, window

from courtside.functions.clock import is_valid_clock
from courtside.functions.keys import season_key
from courtside.functions.measures import one_if, sum_columns
from courtside.functions.tallies import seq_block, tally, count_distinct_plays_if
from courtside.scaling.running import (
    previous_non_null,
    running_sum,
    with_running_aggregates,
)


def partial_activity_counts(
    plays: DataFrame, window_duration: str = "5 minutes"
) -> DataFrame:
    """Compute partial play counts per game and ``logged_at`` window. Supports batch and streaming input."""
    partial_counts = plays.groupBy(
        "game_key", window("logged_at", window_duration), seq_block()
    ).agg(
        count_distinct_plays_if(lit(True)).alias("n_plays"),
        tally("points"),
        count_distinct_plays_if(~is_valid_clock()).alias("bad_clocks"),
    )
    return partial_counts.withColumn("window_start", col("window.start")).drop("window")


def season_activity(partial_counts: DataFrame) -> DataFrame:
    """Roll up ``partial_activity_counts`` into plays, live games, points and invalid clocks per season and window."""
    windows = partial_counts.groupBy(season_key(), "window_start")
    return windows.agg(
        *sum_columns("n_plays"),
        count_distinct("game_key").alias("n_games"),
        *sum_columns("points", "bad_clocks")
    )


def feed_sessions(
    plays: DataFrame, max_gap: timedelta = timedelta(minutes=3)
) -> DataFrame:
    """Sessionize each game's plays by ``logged_at``. Only a gap longer than ``max_gap`` ends a session.

    A time bucket of that length cannot span two sessions, so plays are pre-aggregated per bucket.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    time_bucket = floor(unix_micros("logged_at") / gap_micros).alias("slot")
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "n_plays": F.sum,
        "min_seq": F.min,
        "max_seq": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    blocks = plays.groupBy("game_key", time_bucket, seq_block()).agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        count_distinct_plays_if(lit(True)).alias("n_plays"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    buckets = with_running_aggregates(
        blocks.groupBy("game_key", "slot").agg(*agg_exprs),
        ["game_key"],
        ["slot"],
        before=previous_non_null("ended_at"),
    )
    is_new_session = unix_micros("started_at") - unix_micros("before") > gap_micros
    sessionized = with_running_aggregates(
        buckets, ["game_key"], ["slot"], session_no=running_sum(one_if(is_new_session))
    )
    return (
        sessionized.groupBy("game_key", "session_no").agg(*agg_exprs).drop("session_no")
    )
