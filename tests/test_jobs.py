"""Job tests on synthetic input, covering reruns, restarts, quarantine and write/read round trips."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtside.cli import main
from courtside.jobs import archive, event_log, seasons
from courtside.plans.catalog import QUERIES
from courtside.sinks.table import StoredTable
from courtside.sources.tables import read_table
from tests.rows import (
    EXAMPLE_GAME,
    make_arrow_table,
    timestamp_at,
    make_box_score_html,
    make_commentary_html,
    make_game_page_row,
    log,
    make_df,
    values,
)


def read_quarantined_rows(spark, target, *columns):
    (quarantine_dir,) = Path(target, "quarantine").iterdir()
    return values(spark.read.parquet(str(quarantine_dir)), *columns)


def test_republish_overwrites_only_selected_games(spark, target):
    initial_pages = [
        make_game_page_row(
            1, "G1", "1Q", make_commentary_html("a 파울", "a 스틸", "a 교체")
        ),
        make_game_page_row(2, "G2", "1Q", make_commentary_html("b 파울")),
        make_game_page_row(
            3, "G3", "1Q", make_commentary_html("c 파울", date="2023.02.30")
        ),
        make_game_page_row(4, "G4", "1Q", make_commentary_html("d 파울")),
    ]
    event_log.publish_event_log(make_df(spark, "game_pages", initial_pages), target)
    assert read_quarantined_rows(spark, target, "game_key", "reason") == [
        ("G1", "bad_substitution")
    ]

    updated_pages = [
        make_game_page_row(
            5, "G1", "1Q", make_commentary_html("x 블록", date="2022.10.09")
        ),
        make_game_page_row(6, "G1", "OT", make_commentary_html("x 블록")),
        make_game_page_row(7, "G2", "1Q", make_commentary_html("x 블록")),
        make_game_page_row(8, "G3", "1Q", make_commentary_html()),
        make_game_page_row(9, "G4", "1Q", "<html>503</html>"),
    ]
    pages_df = make_df(spark, "game_pages", updated_pages)
    published = event_log.publish_event_log(
        pages_df, target, ["G1", "G3", "G4"], overtime=False
    )
    assert values(
        spark.read.parquet(published.path), "game_key", "game_date", "player"
    ) == [
        ("G1", date(2022, 10, 9), "x"),
        ("G2", date(2022, 10, 8), "b"),
        ("G4", date(2022, 10, 8), "d"),
    ]
    assert read_quarantined_rows(spark, target, "game_key", "reason") == [
        ("G4", "not_loaded")
    ]


def test_incremental_update_rewrites_only_games_whose_latest_page_changed(
    spark, target, monkeypatch
):
    old_pages = [
        make_game_page_row(1, "G1", "2Q", make_commentary_html("a 3점슛성공")),
        make_game_page_row(2, "G2", "1Q", make_commentary_html("b 덩크슛성공")),
    ]
    new_pages = [
        make_game_page_row(3, "G1", "1Q", make_commentary_html("a 자유투성공")),
        make_game_page_row(4, "G2", "1Q", None),
        make_game_page_row(5, "G2", "1Q", make_commentary_html("late 파울"), seconds=0),
        make_game_page_row(6, "G2", "boxscore", make_box_score_html([("b", 2)])),
    ]
    all_pages_df = make_df(spark, "game_pages", old_pages + new_pages)
    event_log.update_event_log(make_df(spark, "game_pages", old_pages), target)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "overwrite_partitions", raise_interrupted)
        event_log.update_event_log(all_pages_df, target)
    expected = [("G1", 2, 2, 2, 2, 4), ("G2", 1, 1, 1, 1, 2)]
    assert values(event_log.update_event_log(all_pages_df, target).games()) == expected

    stored_files = set(Path(target).rglob("*.parquet"))
    event_log.update_event_log(all_pages_df, target)
    assert set(Path(target).rglob("*.parquet")) == stored_files


def test_empty_run_increments_run_number(spark, target):
    event_log.update_event_log(make_df(spark, "game_pages", []), target)
    pages_df = make_df(
        spark,
        "game_pages",
        [make_game_page_row(1, "G1", "1Q", make_commentary_html("a 파울"))],
    )
    assert values(
        event_log.update_event_log(pages_df, target).games(), "written_by"
    ) == [2]


def test_only_complete_seasons_are_published(spark, target):
    seasons_df = make_df(
        spark, "seasons", [("A", 1, ""), ("B", 1, ""), ("C", 2, ""), ("D", 0, "")]
    )

    def publish(pages):
        checks_df = seasons.publish_seasons(
            seasons_df, make_df(spark, "game_pages", pages), target, roster_size=1
        )
        return values(checks_df, "season_key", "n_rows", "published", "stored_rows")

    initial_pages = [
        make_game_page_row(page_id, key, "boxscore", make_box_score_html([("p", 5)]))
        for page_id, key in enumerate(["A1", "B1", "C1", "E1"])
    ]
    assert publish(initial_pages) == [
        ("A", 2, True, 2),
        ("B", 2, True, 2),
        ("C", 2, False, 0),
        ("D", 0, False, 0),
    ]

    renamed_stat_page = make_game_page_row(
        8,
        "A1",
        "boxscore",
        make_box_score_html([("p", 7)], stat="NEW", date="2023.01.01"),
    )
    oversized_roster_page = make_game_page_row(
        9, "B1", "boxscore", make_box_score_html([("p", 7), ("q", 7)])
    )
    assert publish([*initial_pages, renamed_stat_page, oversized_roster_page])[:2] == [
        ("A", 2, True, 2),
        ("B", 4, False, 2),
    ]
    stored_df = spark.read.parquet(f"{target}/season_box_scores")
    assert values(stored_df, "season_key", "season", "side", "stats") == [
        *[("A", "2023-2023", side, {"NEW": "7"}) for side in ("away", "home")],
        *[("B", "2022-2022", side, {"PTS": "5"}) for side in ("away", "home")],
    ]


def test_compaction_sorts_rows_and_overwrites_season_partitions(spark, target):
    plays = log(EXAMPLE_GAME, "S1N2") + log(EXAMPLE_GAME, "S1N1") * 2
    report_df = archive.compact_archive(make_df(spark, "plays", plays[::-1]), target)
    assert values(report_df, "n_games", "n_plays", "repeats_dropped") == [(2, 50, 25)]
    stored_rows = pq.read_table(
        sorted(Path(target, "plays", "season_key=S1N").glob("*.parquet"))
    ).to_pylist()
    assert [(row["game_key"], row["seq"]) for row in stored_rows] == sorted(
        {(row["game_key"], row["seq"]) for row in plays}
    )
    rerun_report_df = archive.compact_archive(
        make_df(spark, "plays", stored_rows), target
    )
    assert values(rerun_report_df, "n_plays", "repeats_dropped") == [(50, 0)]


def test_stale_crawl_or_reinitialization_does_not_overwrite_newer_crawl(spark, target):
    plays_df = make_df(spark, "plays", log(EXAMPLE_GAME))
    archive.start_archive(plays_df, target)
    for player, crawl_id, seconds in (("new", 1, 9), ("old", 2, 5)):
        crawl = log(
            f"1Q 10:00 A {player} fouls",
            crawl_id=crawl_id,
            crawled_at=timestamp_at(seconds),
        )
        archive.merge_crawls(make_df(spark, "recrawled_plays", crawl), target)
    assert values(
        archive.start_archive(plays_df, target).read(), "player", "crawl_id"
    ) == [("new", 1)]


def test_season_totals_refresh_is_idempotent(spark, target):
    original_log = (
        "1Q 09:00 A same fouls; 1Q 08:00 A gone fouls; 1Q 07:00 A more ft_made"
    )
    recrawled_log = (
        "1Q 09:00 A same fouls; 1Q 08:00 A new fouls; 1Q 07:00 A more fg3_made"
    )
    plays_df = make_df(
        spark, "plays", log(original_log) + log("1Q 09:00 A far fouls", "S2N1")
    )
    crawls_df = make_df(
        spark,
        "recrawled_plays",
        log(recrawled_log, crawl_id=1, crawled_at=timestamp_at(0)),
    )
    archive.write_season_totals(plays_df, target)
    other_season_files = list(Path(target, "season_totals", "season_key=S2N").iterdir())

    assert values(
        archive.refresh_season_totals(plays_df, crawls_df, target),
        "player",
        "outcome",
        "points",
    ) == [
        ("far", "unchanged", 0),
        ("gone", "deleted", 0),
        ("more", "updated", 3),
        ("new", "inserted", 0),
        ("same", "unchanged", 0),
    ]
    rerun_rows = values(
        archive.refresh_season_totals(plays_df, crawls_df, target), "outcome", "points"
    )
    assert rerun_rows == [("unchanged", 0)] * 3 + [("unchanged", 3)]
    assert (
        list(Path(target, "season_totals", "season_key=S2N").iterdir())
        == other_season_files
    )


def _write_sheet_folder(
    folder: Path, header: list[str], *records: str, line_separator: str = "\n"
) -> str:
    folder.mkdir()
    (folder / "log.csv").write_bytes(
        line_separator.join([",".join(header), *records]).encode()
    )
    return str(folder)


def test_cli_lists_and_runs_queries_jobs_and_streams(
    spark, data_root, tmp_path, capsys
):
    data_dir = f"{data_root}/sf0.001"
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "game_results", data_dir, "--output", f"{tmp_path}/results"])
    main(["publish-log", data_dir, f"{tmp_path}/log", "--no-overtime"])
    main(["stream-box-rows", data_dir, f"{tmp_path}/live"])
    for output_dir in ("results", "log/event_log", "live/box_lines"):
        assert not spark.read.parquet(f"{tmp_path}/{output_dir}").isEmpty()


def test_cli_writes_player_range_report(spark, tmp_path, target):
    pq.write_table(
        make_arrow_table("plays", log(EXAMPLE_GAME) + log(EXAMPLE_GAME, "S1N2")),
        tmp_path / "plays.parquet",
    )
    options = ["--game", "S1N2", "--start-q", "2Q", "--end-q", "OT", "--output", target]
    main(["player-range", "a1", str(tmp_path), *options])
    assert values(spark.read.parquet(target), "game_key", "points", "fg_label") == [
        ("S1N2", 3, "50.0% (1/2)")
    ]
