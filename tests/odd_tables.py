"""Synthetic input tables with deliberately corrupted rows that satisfy only the tables' key constraints."""

from pathlib import Path
from random import Random
from unicodedata import normalize

import pyarrow.parquet as pq

from courtside.vocabulary import ACTION_WORDS, FLAGS, PERIODS
from tests.rows import make_arrow_table, timestamp_at

GAME_KEYS = [f"S1N{number}" for number in (*range(1, 12), 1001)] + [
    "S2 가=%N1",
    "S2 가=%N2",
    "007",
    "no-number",
]
PLAYERS = [
    "a",
    "a ",
    "A",
    "b|c",
    "가나다",
    "가나라",
    normalize("NFD", "가나다"),
    "😀",
    "￠",
    "",
    "팀",
    None,
]
CLOCKS = [
    "10:00",
    "07:30",
    "05:00",
    "05:00",
    "04:59",
    "00:00",
    "00:00",
    "99:99",
    "5:00",
    "05:00\n",
    "",
    "٠٥:٠٠",
]
DATES = [
    "2022.10.08 (토)",
    "2022.10.08",
    "2023.01.01 (일)",
    "2019.12.31x",
    "2023.02.30 (목)",
    "2023-01-05",
    "20",
    None,
]
TEXTS = ["notice", 'a,"b"', " two\r\nlines\r", "", "\\", "#", "-", "0"]
MESSAGES = [
    "a 파울",
    "a 파울 5반칙",
    "a 5반칙 파울",
    "a 5반칙",
    "5반칙",
    " ",
    "a  b 3점슛성공",
    "\u3000a 파울자유투\xa0",
    "a\t파울",
    "a 교체(IN)",
    "a 교체(OUT",
    "a 교체(",
    "a 교체",
    "a 교체((IN))",
    "a 선수교체(😀😀",
    "교체",
    "a 경고(1)",
    "\x1fa 스틸\x85",
]
HEADERS = [
    ("No", "No"),
    ("No", "No.1"),
    ("Name", "Name"),
    ("PTS", "PTS"),
    ("PTS", None),
    (None, "AST"),
    ("MIN", "MIN"),
    ("REB", "TOT"),
    ("2P", "M"),
    (None, None),
    ("Team", ""),
    ("Starting", "Starting"),
    ('x,"y', "z"),
]
CELLS = [
    "*",
    "합계",
    "00",
    "7",
    "12",
    "DNP",
    "12:34",
    "1234567890",
    "3\n",
    "",
    None,
    None,
    ' a,"b ',
]
INVALID_FLAGS = ["#REF!", "1000", "1\n", "1.5"]
FLAG_CELLS = (
    ["-"] * 150
    + ["0", "", None, " - ", "1", "1", "1.0", "2", " 1 ", "007"] * 3
    + INVALID_FLAGS
)
MATCHUPS = ["AB", "AB", "BA", "BA", "CA", "AA", "AD"]


def _make_play(rng: Random, game_progress: float) -> dict:
    event_draw = rng.random()
    expected_period = PERIODS[int(game_progress * len(PERIODS))]
    actions = (
        ["교체"] * 40 if event_draw < 0.4 else [None, "속공", "", "팀", "기타", "교체"]
    )
    return {
        "period": rng.choice(PERIODS) if rng.random() < 0.1 else expected_period,
        "clock": rng.choice(CLOCKS),
        "team": rng.choice("AAAAAAABBBBC"),
        "player": rng.choice(PLAYERS[: rng.choice((2, 12))]),
        "action": rng.choice(
            [*ACTION_WORDS.values(), "파울", "파울", "어시스트", "3점슛성공", *actions]
        ),
        "sub": (
            rng.choice(["IN", "IN", "IN", "OUT", "in", ""])
            if event_draw < 0.4
            else None
        ),
        "other": rng.choice(TEXTS) if rng.random() < 0.05 else None,
    }


def _make_game_log(rng: Random, game_key: str, n_plays: int) -> list[dict]:
    seq_numbers = sorted(rng.sample(range(-70, 200), n_plays))
    return [
        {"game_key": game_key, "seq": seq, **_make_play(rng, i / n_plays)}
        for i, seq in enumerate(seq_numbers)
    ]


def _make_sheet_row(rng: Random, play: dict) -> dict:
    corrupted_field = {
        rng.choice(["period", "team", "clock", "player"]): rng.choice(
            [None, "", "-", "0"]
        )
    }
    return {
        **play,
        **{flag: rng.choice(FLAG_CELLS) for flag in FLAGS},
        **(corrupted_field if rng.random() < 0.1 else {}),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_cell_texts() -> tuple:
        return (
            choice(["", choice([*MESSAGES, None])]),
            choice([*CLOCKS, None]),
            choice(["", choice(MESSAGES)]),
        )

    def make_headers_and_cells() -> tuple:
        return rng.choices(HEADERS, k=choice([1, 4, 6])), rng.choices(
            CELLS, k=choice([0, 4, 7])
        )

    plays = [
        play
        for key in GAME_KEYS
        for play in _make_game_log(rng, key, choice([3, 200, 200, 200]))
    ]
    plays += [
        {**play, "game_key": "S3N1"}
        for play in plays
        if play["game_key"] == GAME_KEYS[1]
    ]
    crawls = [
        {
            **play,
            "crawl_id": crawl_id,
            "crawled_at": timestamp_at(choice([0, 0, 0, 0, crawl_id % 3])),
        }
        for crawl_id in range(12)
        for play in _make_game_log(
            rng, choice([*GAME_KEYS[-5:], "S4N1"]), choice([1, 30])
        )
    ]
    range_bound_options = [None, *PERIODS, "5Q", ""], [None, *CLOCKS]
    tables = {
        "seasons": [
            ("S1N", 11, "u/"),
            ("S1N1", 2, ""),
            ("S5N", None, "u/"),
            ("S6N", 0, "u/"),
            ("S7N", -1, "u/"),
        ],
        "game_pages": [],
        "games": [
            (key, *choice(MATCHUPS), choice(DATES[: choice((4, 8))]))
            for key in GAME_KEYS[1:]
        ],
        "plays": add_duplicates(
            [
                {
                    **play,
                    "logged_at": timestamp_at(
                        90 * rng.randrange(120) + choice([0, 0, 1e-6])
                    ),
                }
                for play in plays
            ]
        ),
        "recrawled_plays": add_duplicates(crawls),
        "sheet_rows": add_duplicates(
            [_make_sheet_row(rng, play) for play in plays[:900]]
        ),
        "range_requests": [
            (
                request_id,
                choice(GAME_KEYS[:4]),
                choice(PLAYERS[:3]),
                *map(choice, range_bound_options * 2),
            )
            for request_id in range(400)
        ],
        "commentary_cells": add_duplicates(
            [
                (key, period, position, *make_cell_texts(), timestamp_at(0))
                for key in GAME_KEYS[:4]
                for period in PERIODS
                for position in rng.sample(range(-5, 90), 25)
            ]
        ),
        "box_rows": add_duplicates(
            [
                (key, side, kind, position, *make_headers_and_cells(), timestamp_at(0))
                for key in GAME_KEYS
                for side in ("home", "away")
                for kind in ("roster", "stats", "legend")
                for position in rng.sample(range(8), 5)
            ]
        ),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
