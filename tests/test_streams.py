"""Test that streaming results match batch results regardless of arrival order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from courtside.jobs.archive import start_archive
from courtside.plans.definitions import load_definition
from courtside.sources.tables import read_table, stream_table
from courtside.streaming import ingest, live
from tests.odd_tables import write_edge_case_tables
from tests.rows import (
    make_arrow_table,
    make_commentary_html,
    make_game_page_row,
    log,
    values,
)
from tests.sql_check import run_sql

# Maps each result's definition name to its stream function and source table.
STREAMS = {
    "event_log_replace": (ingest.ingest_crawls, "recrawled_plays"),
    "stream_page_ingest": (ingest.ingest_pages, "game_pages"),
    "stream_team_summary": (live.live_team_summary, "plays"),
    "stream_plus_minus": (live.live_plus_minus, "plays"),
    "stream_commentary_plays": (ingest.ingest_commentary, "commentary_cells"),
    "stream_box_lines": (ingest.ingest_box_rows, "box_rows"),
    "stream_feed_activity": (live.live_feed_activity, "plays"),
    "stream_feed_sessions": (live.live_feed_sessions, "plays"),
}


def run_micro_batches(
    spark, work_dir: Path, start_stream, table_name: str, batches, *lookup_dfs
):
    """Restart the stream for each batch. Replay the second batch to simulate a failure before its commit."""
    (work_dir / f"{table_name}.parquet").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            batch, work_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
        )
        result_df = start_stream(
            stream_table(spark, str(work_dir), table_name),
            *lookup_dfs,
            f"{work_dir}/target",
        ).wait()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (work_dir / "target" / "checkpoint" / "commits" / commit_file).unlink()
    return result_df


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))

    def run_case(definition_name, work_dir):
        session, (start_stream, table_name) = (
            spark.newSession(),
            STREAMS[definition_name],
        )
        data_dir = (
            f"{data_root}/sf0.001" if table_name == "game_pages" else edge_case_dir
        )
        source = pq.read_table(f"{data_dir}/{table_name}.parquet")
        arrival_order = Random(4).sample(range(len(source)), len(source))
        batches = [
            source.take(arrival_order[0::3]),
            source.take(arrival_order[1::3]),
            source.take(arrival_order[2::3] + arrival_order[0:60:3]),
        ]
        if table_name == "recrawled_plays":
            start_archive(read_table(session, data_dir, "plays"), f"{work_dir}/target")
        lookup_dfs = (
            [read_table(session, data_dir, "games")]
            if table_name == "commentary_cells"
            else []
        )
        expected = run_sql(load_definition(definition_name), data_dir)
        result_df = run_micro_batches(
            session, work_dir, start_stream, table_name, batches, *lookup_dfs
        )
        return result_df.select(expected.column_names).toArrow(), expected

    selected_definitions = [
        item.callspec.params["defined"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp("stream"))
            for name in selected_definitions
        }


def test_late_arriving_page_does_not_overwrite_newer_empty_page(spark, tmp_path):
    batches = [
        [
            make_game_page_row(2, "G1", "1Q", make_commentary_html("a 파울")),
            make_game_page_row(3, "G1", "2Q", make_commentary_html("b 파울")),
        ],
        [make_game_page_row(4, "G1", "1Q", make_commentary_html())],
        [
            make_game_page_row(1, "G1", "1Q", make_commentary_html("late 파울")),
            make_game_page_row(5, "G1", "2Q", "<html>503</html>"),
        ],
    ]
    tables = [make_arrow_table("game_pages", batch) for batch in batches]
    plays_df = run_micro_batches(
        spark, tmp_path, ingest.ingest_pages, "game_pages", tables
    )
    assert values(plays_df, "page_id", "player") == [(3, "b")]
    assert values(
        spark.read.parquet(f"{tmp_path}/target/quarantine"), "page_id", "reason"
    ) == [(5, "not_loaded")]


def test_polling_stream_processes_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    source_dir = tmp_path / "plays.parquet"
    plays = log("1Q 09:00 A a fg3_made; 1Q 08:00 A a ft_made")
    source_dir.mkdir()
    activity = live.live_feed_activity(
        stream_table(spark, str(tmp_path), "plays"), f"{tmp_path}/target", "1 second"
    )
    try:
        for n_plays, points in ((1, 3), (2, 4)):
            pq.write_table(
                make_arrow_table("plays", plays[:n_plays]), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(source_dir / f"{n_plays}.parquet")
            # Wait twice: a trigger that started before the file arrived can make the first call return early.
            for _ in range(2):
                activity.query.processAllAvailable()
            assert values(activity.read(), "n_plays", "points") == [(n_plays, points)]
        assert (
            "rocksdbGetCount"
            in activity.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        activity.query.stop()
