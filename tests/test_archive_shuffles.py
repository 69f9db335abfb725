"""Tests that the log archive shuffles each play once and keeps tasks and files bounded. All games are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from courtside.jobs import archive
from courtside.settings import ROWS_PER_TASK
from courtside.sources.tables import stream_table
from courtside.streaming.ingest import ingest_crawls
from courtside.streaming.journal import Journal
from tests.plan_metrics import measure_shuffle_bytes
from tests.rows import timestamp_at, log, make_random_plays_df, make_df, values


def _get_file_row_counts(target):
    return [
        pq.read_metadata(path).num_rows
        for path in Path(target, "log_archive").glob("*/*.parquet")
    ]


def _make_crawl_rows(game_key, crawl_id, seconds, *players):
    text = ";".join(f"1Q 05:00 A {player} fouls" for player in players)
    return log(
        text,
        game_key,
        crawl_id=crawl_id,
        crawled_at=None if seconds is None else timestamp_at(seconds),
    )


def test_initial_load_shuffles_once_and_merge_does_not_shuffle_stored_plays(
    spark, tmp_path, target
):
    plays_df = make_random_plays_df(spark, tmp_path / "plays", n_games=60)
    crawl_df = make_df(spark, "recrawled_plays", _make_crawl_rows("S1N1", 1, 0, "new"))
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: plays_df.repartition("game_key")
        .write.format("noop")
        .mode("append")
        .save(),
    )

    assert (
        measure_shuffle_bytes(spark, lambda: archive.start_archive(plays_df, target))
        < 1.2 * baseline_bytes
    )
    assert (
        measure_shuffle_bytes(spark, lambda: archive.merge_crawls(crawl_df, target))
        < 0.1 * baseline_bytes
    )
    assert (
        sum(_get_file_row_counts(target))
        == plays_df.filter("game_key != 'S1N1'").count() + 1
    )


def test_large_game_is_split_across_tasks(spark, tmp_path, target):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK.key, 2000)
    plays_df = make_random_plays_df(
        session, tmp_path / "plays", n_games=1, n_plays=10_000
    )
    archive.start_archive(plays_df.union(plays_df.filter(col("seq") % 2 == 0)), target)
    assert (
        sum(_get_file_row_counts(target)) == 10_000
        and max(_get_file_row_counts(target)) <= 2000
    )
    archive.merge_crawls(
        make_df(session, "recrawled_plays", _make_crawl_rows("S1N1", 1, 0, "new")),
        target,
    )
    assert (
        sum(_get_file_row_counts(target)) == 10_001
        and max(_get_file_row_counts(target)) <= 2000
    )


def test_repeated_merges_do_not_accumulate_small_files(spark, target):
    for i in range(4):
        archive.merge_crawls(
            make_df(spark, "recrawled_plays", _make_crawl_rows(f"S1N{i}", i, 0, "a")),
            target,
        )
        assert (
            sum(_get_file_row_counts(target)) == i + 1
            and len(_get_file_row_counts(target)) <= 3
        )


@pytest.mark.parametrize("max_broadcast", ["10m", "-1"])
def test_merge_handles_nulls_duplicates_late_rows_and_empty_input(
    spark, target, max_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", max_broadcast)
    plays = [
        play
        for key in ("G1", "G2", "G3", "", None)
        for play in log("1Q 05:00 A old fouls", key)
    ]
    archive.start_archive(
        make_df(session, "plays", plays * 2 + [{**plays[2], "seq": None}]), target
    )
    latest_crawl = _make_crawl_rows("G1", 7, 5, "won", "-")
    null_id_crawl = _make_crawl_rows("G2", None, None, "old", "more")
    first_batch = (
        latest_crawl[:1] * 2
        + null_id_crawl[1:]
        + _make_crawl_rows(None, 1, 0, "keyless")
        + _make_crawl_rows("", 2, None, "timeless")
    )
    late_batch = [
        {**latest_crawl[1], "crawled_at": timestamp_at(1)},
        *_make_crawl_rows("G1", 8, 3, "lost", "lost", "lost"),
    ]
    for batch in (first_batch, [], late_batch):
        archive_table = archive.merge_crawls(
            make_df(session, "recrawled_plays", batch), target
        )
    assert values(archive_table.read(), "game_key", "seq", "player", "crawl_id") == [
        (None, 1, "old", None),
        ("", 1, "timeless", 2),
        ("G1", 1, "won", 7),
        ("G1", 2, None, 7),
        ("G2", 1, "old", None),
        ("G2", 2, "more", None),
        ("G3", 1, "old", None),
    ]


def test_stream_shuffles_crawls_for_archive_but_not_for_journal(
    spark, tmp_path, target
):
    crawls_df = make_random_plays_df(
        spark,
        tmp_path / "recrawled_plays.parquet",
        n_games=30,
        schema="recrawled_plays",
    )
    baseline_bytes = measure_shuffle_bytes(
        spark,
        lambda: crawls_df.repartition("game_key")
        .write.format("noop")
        .mode("append")
        .save(),
    )
    stream_df = stream_table(spark, str(tmp_path), "recrawled_plays")

    assert (
        measure_shuffle_bytes(spark, lambda: ingest_crawls(stream_df, target).wait())
        < 1.2 * baseline_bytes
    )
    assert values(
        spark.read.parquet(f"{target}/journal"), *crawls_df.columns
    ) == values(crawls_df)


def test_journal_preserves_nulls_and_duplicates_and_limits_file_size(spark, target):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK.key, 8)
    rows = (
        _make_crawl_rows("G1", 1, 0, *"abcdef") * 2
        + _make_crawl_rows(None, None, None, "-")
        + _make_crawl_rows("", 2, 0, "g")
    )
    crawls_df = make_df(session, "recrawled_plays", rows).coalesce(1)
    for batch_id, batch_df in enumerate([crawls_df.limit(0), crawls_df]):
        Journal(crawls_df, target).record(batch_df, batch_id, shuffle=False)
    assert values(
        session.read.parquet(f"{target}/journal"), *crawls_df.columns
    ) == values(crawls_df)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(target, "journal").glob("*/*.parquet")
        )
        <= 4
    )
