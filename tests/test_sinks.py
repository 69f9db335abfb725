"""Tests for stored tables, CSV grids and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from courtside import storage
from courtside.sinks import table as table_module
from courtside.sinks.table import GAME_BLOCK_COLUMN, StoredTable, overwrite_games
from tests.rows import make_df, values

SCHEMA = "game_key string, seq long, day string"


@pytest.fixture
def by_day(spark, target):
    df = make_df(
        spark,
        SCHEMA,
        [
            ("G1", 2, "mon"),
            ("G2", 1, "mon"),
            ("G1", 1, "mon"),
            ("G3", 1, None),
            ("G4", 1, "sun"),
        ],
    )
    table = StoredTable.like(
        df, target, [GAME_BLOCK_COLUMN, "day"], ["game_key", "seq"]
    )
    assert values(table.read()) == []
    table.upsert(df, ["game_key"])
    return table


def get_day_partition_path(table, day):
    return Path(table.path, f"{GAME_BLOCK_COLUMN}=G", f"day={day}")


def test_rows_are_sorted_within_partition(by_day):
    (file,) = get_day_partition_path(by_day, "mon").glob("*.parquet")
    assert pq.ParquetFile(file).read().to_pydict() == {
        "game_key": ["G1", "G1", "G2"],
        "seq": [1, 2, 1],
    }


@pytest.mark.parametrize("max_named", [0, 100])
def test_replace_moves_and_deletes_keys_without_rewriting_other_partitions(
    spark, by_day, monkeypatch, max_named
):
    monkeypatch.setattr(table_module, "_MAX_NAMED_FOLDERS", max_named)
    unaffected_files = list(get_day_partition_path(by_day, "sun").iterdir())
    by_day.replace(
        make_df(spark, SCHEMA, [("G1", 9, "tue")]),
        make_df(spark, "game_key string", [("G1",), ("G3",)]),
    )
    expected = [("G1", 9, "tue"), ("G2", 1, "mon"), ("G4", 1, "sun")]
    assert (
        values(by_day.read())
        == values(spark.read.parquet(by_day.path).drop(GAME_BLOCK_COLUMN))
        == expected
    )
    assert list(get_day_partition_path(by_day, "sun").iterdir()) == unaffected_files
    assert not list(Path(by_day.path, "_staging").iterdir())


def test_overwrite_deletes_games_with_edge_case_keys(spark, target):
    df = make_df(
        spark,
        SCHEMA,
        [(key, 1, "mon") for key in ("7", "", "a/b:%41 {c}*1", "..", "kept")],
    )
    overwrite_games(df, df, target)
    table = overwrite_games(df.limit(0), df.filter("game_key != 'kept'"), target)
    assert values(table.read(), "game_key") == ["kept"]


def test_next_upsert_recovers_partition_lost_in_interrupted_write(
    spark, by_day, monkeypatch
):
    def delete_partition_and_fail(table, *_):
        for file in get_day_partition_path(table, "mon").iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", delete_partition_and_fail)
        by_day.upsert(make_df(spark, SCHEMA, [("G1", 7, "mon")]), ["game_key"])
    expected = [("G1", 7), ("G2", 1), ("G3", 1), ("G4", 1)]
    assert values(by_day.read(), "game_key", "seq") == expected
    by_day.upsert(make_df(spark, SCHEMA, [("G5", 1, "mon")]), ["game_key"])
    assert values(spark.read.parquet(by_day.path), "game_key", "seq") == [
        *expected,
        ("G5", 1),
    ]


def test_large_season_is_partitioned_by_game_block_and_can_be_compacted(spark, target):
    df = make_df(
        spark, SCHEMA, [(f"S1N{game_number}", 1, "mon") for game_number in range(3000)]
    )
    table = StoredTable.by_game(df, target)
    for compact in (False, False, True):
        table.append(df, compact)
    assert table.read_for_update(df.select("game_key")).count() == 9000
    assert [
        pq.read_metadata(file).num_rows
        for file in Path(target).glob(f"{GAME_BLOCK_COLUMN}=*/*.parquet")
    ] == [3000] * 3


def test_temp_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with storage.stored(session.range(3)) as df:
        assert df.count() == 3 and list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.iterdir())


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(cluster_session)
