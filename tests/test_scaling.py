"""Splitting large groups does not change results, and query plans remain scalable."""

import re
from itertools import accumulate
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor

from courtside.jobs.event_log import publish_event_log
from courtside.operators.crawl import game_manifest, extract_for_games
from courtside.operators.pages import read_pages
from courtside.plans.catalog import QUERIES
from courtside.scaling import games, running
from courtside.scaling.components import connected_components
from courtside.scaling.games import split_oversized_games
from courtside.scaling.sizes import broadcast_if_small
from courtside.sinks.table import StoredTable
from courtside.sources.tables import read_tables, stream_table
from courtside.streaming.live import live_plus_minus
from tests.rows import (
    EXAMPLE_GAME,
    make_arrow_table,
    make_commentary_html,
    make_game_page_row,
    log,
    make_df,
    values,
)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("backwards", [False, True])
def test_partitioned_running_aggregates_match_single_window(spark, backwards):
    choice = Random(1).choice
    data = [
        (choice(["hot", "hot", None, f"k{seq}"]), seq, choice([None, None, seq % 7]))
        for seq in range(-30, 90)
    ]
    df = make_df(spark, "key string, seq long, x long", data)
    aggregates = {
        "n": running.running_count(),
        "total": running.group_sum("x"),
        "best": running.preceding_max("x"),
        "before": running.previous_non_null("x"),
        "now": running.forward_fill("x"),
    }
    partitioned_df = df.withColumn(running.PART_COLUMN, floor(col("seq") / 4))
    result = running.with_running_aggregates(
        partitioned_df, ["key"], backwards=backwards, **aggregates
    )
    assert values(result.drop(running.PART_COLUMN)) == values(
        running.with_running_aggregates(df, ["key"], backwards=backwards, **aggregates)
    )


def test_range_partitioning_splits_hot_key(split_spark):
    df = make_df(
        split_spark, "key string, seq long", [("hot", seq) for seq in range(90)]
    )
    partitioned_df = running.partition_by_range(df, ["key"], ["seq"])
    assert len(set(values(partitioned_df, running.PART_COLUMN))) > 1
    totals = running.with_running_aggregates(
        partitioned_df, ["key"], total=running.running_sum("seq")
    )
    assert values(totals, "total") == list(accumulate(range(90)))


def test_only_oversized_games_are_split_out(split_spark):
    df = make_df(
        split_spark,
        "game_key string, seq long",
        [("copied", 1)] * 5 + [("plain", seq) for seq in range(4)],
    )
    assert [set(values(part, "game_key")) for part in split_oversized_games(df)] == [
        {"plain"},
        {"copied"},
    ]
    assert split_oversized_games(df.distinct())[1] is None


def test_large_key_list_is_not_broadcast(split_spark, capsys):
    df = split_spark.range(100)
    assert "Broadcast" in get_query_plan(
        df.join(broadcast_if_small(split_spark.range(2)), "id"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        df.join(broadcast_if_small(split_spark.range(3)), "id"), capsys
    )


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_connected_components_of_long_chains_and_random_graphs(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(2)
    shuffled = rng.sample(range(40), 40)
    graphs = {
        "chain": list(zip(range(39), range(1, 40))),
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "sparse": [(rng.randrange(40), rng.randrange(40)) for _ in range(25)],
    }
    expected = []
    for name, edges in graphs.items():
        components = {node: {node} for node in range(40)}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
        expected += [
            (name, node, min(component))
            for node, component in components.items()
            if node != min(component)
        ]
    edges_df = make_df(
        spark,
        "graph string, a int, b int",
        [(name, *edge) for name in graphs for edge in graphs[name]],
    )
    assert values(connected_components(edges_df, ["graph"], "a", "b")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("team_summary", 2),
        ("player_summary", 1),
        ("plus_minus", 1),
        ("on_court_stints", 1),
        ("on_court_attribution", 1),
        ("possessions", 1),
    ],
)
def test_reports_avoid_python_udfs_and_extra_shuffles(
    spark, data_root, capsys, name, shuffles
):
    with mock.patch.object(
        games, "split_by_group_size", wraps=games.split_by_group_size
    ) as size_check_spy:
        plan = get_query_plan(QUERIES[name](spark, f"{data_root}/sf0.001"), capsys)
    assert size_check_spy.call_count <= 1 and plan.count("FileScan") == 1
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|CartesianProduct|NestedLoop|logged_at",
        plan,
    )
    assert plan.count("Exchange") == shuffles


def test_game_flow_scans_plays_once(spark, data_root, capsys):
    plan = get_query_plan(QUERIES["game_flow"](spark, f"{data_root}/sf0.001"), capsys)
    assert (
        plan.count("FileScan") == 2
        and len(re.findall(r"FileScan parquet \[[^]]*home_team", plan)) == 1
    )


@pytest.mark.parametrize("name", ["season_leaders", "team_record_book", "page_headers"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, data_root, capsys, name
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(QUERIES[name](spark, f"{data_root}/sf0.001"), capsys),
    )


def _get_columns_in_joins(df) -> set[str]:
    columns = set()
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Join":
            columns.update(
                name for child in children for name in child.schema().fieldNames()
            )
        nodes += children
    return columns


def test_joins_exclude_html_when_games_exceed_broadcast_limit(split_spark, data_root):
    pages_df, seasons = read_tables(
        split_spark, f"{data_root}/sf0.001", "game_pages", "seasons"
    )
    parsed_df = extract_for_games(pages_df, game_manifest(seasons), read_pages)
    for df in (parsed_df, QUERIES["page_scan"](split_spark, f"{data_root}/sf0.001")):
        assert {"game_key", "html"} & _get_columns_in_joins(df) == {"game_key"}


def _get_total_io_bytes(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        fs_stats.getBytesRead() + fs_stats.getBytesWritten() for fs_stats in statistics
    )


def _run_publish_job(spark, folder, keys):
    html = make_commentary_html(*[f"p{number} 파울" for number in range(50)])
    pages = [
        make_game_page_row(page_id, key, "1Q", html) for page_id, key in enumerate(keys)
    ]
    publish_event_log(make_df(spark, "game_pages", pages), str(folder))


def _run_streaming_job(spark, folder, keys):
    (folder / "plays.parquet").mkdir(parents=True, exist_ok=True)
    plays = make_arrow_table(
        "plays", [play for key in keys for play in log(EXAMPLE_GAME, key)]
    )
    pq.write_table(plays, folder / "plays.parquet" / f"{len(keys)}.parquet")
    live_plus_minus(
        stream_table(spark, str(folder), "plays"), f"{folder}/target"
    ).query.awaitTermination()


@pytest.mark.parametrize("deliver", [_run_publish_job, _run_streaming_job])
def test_single_game_update_io_is_independent_of_table_size(spark, tmp_path, deliver):
    io_bytes = []
    for n_seasons in (3, 30):
        keys = [f"S{season}N{game}" for season in range(n_seasons) for game in (1, 2)]
        deliver(spark, tmp_path / str(n_seasons), keys)
        bytes_before = _get_total_io_bytes(spark)
        deliver(spark, tmp_path / str(n_seasons), ["S0N1"])
        io_bytes.append(_get_total_io_bytes(spark) - bytes_before)
    assert 0 < io_bytes[1] <= 1.1 * io_bytes[0]


def test_truncation_job_count_is_independent_of_partition_count(spark, tmp_path):
    def count_truncation_jobs(n_partitions):
        df = spark.range(n_partitions).selectExpr(
            "id AS value", "nullif(string(id), '0') AS part", "'2022' AS year"
        )
        table = StoredTable.like(
            df, str(tmp_path / str(n_partitions)), ["year", "part"], ["value"]
        )
        table.append(df)
        spark.sparkContext.setJobGroup(table.path, "emptying")
        try:
            table.replace(df.limit(0), df.select("year"))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (
            table.read().isEmpty()
            and pq.read_table(table.path, partitioning=None).num_rows == 0
        )
        assert set(spark.read.parquet(table.path).columns) == set(df.columns)
        table.append(df)
        assert table.read().count() == n_partitions
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(table.path))

    # Adaptive execution may cancel or add a job or two.
    assert count_truncation_jobs(30) <= count_truncation_jobs(2) + 3
