"""Tests for input split sizes on synthetic logs. Larger logs use more scan tasks, bounding per-task shuffle buffers."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from courtside.session import SMALL_SPLIT_SETTINGS, default_settings
from courtside.sources.tables import read_table
from tests.rows import EXAMPLE_GAME, make_arrow_table, log

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def large_files(tmp_path_factory):
    """Write logs for 24 games, with one row group per game padded to 1 MiB by an unused column."""
    data_dir = tmp_path_factory.mktemp("large")
    game_keys = [f"S1N{n}" for n in range(24)]
    n_plays = len(log(EXAMPLE_GAME))
    for table_name in ("plays", "sheet_rows"):
        table = make_arrow_table(
            table_name, [play for key in game_keys for play in log(EXAMPLE_GAME, key)]
        )
        padded_table = table.append_column(
            "padding", pa.array([bytes(2**20 // n_plays)] * len(table))
        )
        pq.write_table(
            padded_table,
            data_dir / f"{table_name}.parquet",
            n_plays,
            compression="none",
            use_dictionary=False,
        )
    pq.write_table(
        make_arrow_table("games", [(key, "A", "B") for key in game_keys]),
        data_dir / "games.parquet",
    )
    return str(data_dir)


def test_explicit_session_split_size_is_preserved(spark, large_files):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    read_table(session, large_files, "plays")
    with default_settings(session, {MAX_PARTITION_BYTES_KEY: "2g"}):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_default_settings_temporarily_overrides_small_split_size(spark, large_files):
    session = spark.newSession()
    read_table(session, large_files, "plays")
    with default_settings(session, {MAX_PARTITION_BYTES_KEY: "2g"}):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "2g"
    assert (
        session.conf.get(MAX_PARTITION_BYTES_KEY)
        == SMALL_SPLIT_SETTINGS[MAX_PARTITION_BYTES_KEY]
    )
