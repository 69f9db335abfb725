"""Test that a stateful micro-batch writes one file per output partition, regardless of the state partition count."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from courtside.sinks.table import StoredTable
from courtside.sources.tables import stream_table
from courtside.streaming import live
from tests.rows import EXAMPLE_GAME, make_arrow_table, log, values

STREAMS = [
    live.live_feed_activity,
    live.live_team_summary,
]


@pytest.mark.parametrize("stream", STREAMS)
def test_micro_batch_writes_one_file_per_partition(spark, tmp_path, stream):
    plays = [
        play
        for season in (1, 2)
        for game in range(12)
        for play in log(EXAMPLE_GAME, f"S{season}N{game}")
    ]
    pq.write_table(make_arrow_table("plays", plays), tmp_path / "plays.parquet")
    stream(stream_table(spark, str(tmp_path), "plays"), f"{tmp_path}/target").wait()
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("target/*/game_block=*")
    } == {1}


def test_first_team_summary_batch_does_not_scan_target_partitions(spark, tmp_path):
    pq.write_table(
        make_arrow_table("plays", log("1Q 09:00 A a fg3_made")),
        tmp_path / "plays.parquet",
    )
    with mock.patch.object(StoredTable, "_scan_folders_of", side_effect=AssertionError):
        summary_df = live.live_team_summary(
            stream_table(spark, str(tmp_path), "plays"), f"{tmp_path}/target"
        ).wait()
    assert values(summary_df, "scope", "points") == [("1Q", 3), ("TOTAL", 3)]
