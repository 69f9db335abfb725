"""Tests that a large batch is written to the journal by multiple tasks, so no single task sorts the whole batch."""

import random

import pyarrow.parquet as pq

from courtside.sources.tables import stream_table
from courtside.streaming.live import live_plus_minus
from tests.rows import make_arrow_table, log, values


def test_large_batch_is_sorted_across_multiple_tasks(spark, tmp_path):
    # Random action strings give each synthetic game about 1 MB of data that shuffle compression cannot shrink.
    rng = random.Random(1)
    game_keys = [f"S1N{n}" for n in range(32)]
    n_plays = 64
    games = [
        log(
            ";".join(
                f"1Q 05:00 A a1 {rng.randbytes(8192).hex()}" for _ in range(n_plays)
            ),
            key,
        )
        for key in game_keys
    ]
    plays = make_arrow_table("plays", [play for game in games for play in game])
    pq.write_table(plays, tmp_path / "plays.parquet", n_plays)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")

    plus_minus_df = live_plus_minus(
        stream_table(session, str(tmp_path), "plays"), str(tmp_path / "live")
    ).wait()

    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "live/journal").rglob("*.parquet")
    ]
    assert values(plus_minus_df, "game_key") == sorted(game_keys)
    assert sum(rows_per_file) == len(plays) and max(rows_per_file) <= len(plays) / 2
