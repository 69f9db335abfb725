"""Helpers for building small test inputs. All teams, players and pages are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from courtside.sources.tables import SCHEMAS
from courtside.vocabulary import ACTION_WORDS, SUBSTITUTION

START_TIME = datetime(2022, 10, 8, 10, tzinfo=UTC)

# A short game covering plays with the same clock time, an unclosed stint, a player who never subs in, and overtime.
EXAMPLE_GAME = """
    1Q 10:00 A a1 IN; 1Q 10:00 B b1 IN; 1Q 09:30 A a1 fg2_made; 1Q 09:00 B b1 fg3_missed
    1Q 08:58 A a1 def_rebounds; 1Q 08:00 A a1 fg2_missed; 1Q 05:55 A a1 fouls; 1Q 05:55 B b1 ft_made
    1Q 05:55 A a1 OUT; 1Q 05:55 A a2 IN; 1Q 05:55 B b1 ft_made; 1Q 03:00 A - timeout
    1Q 02:00 A a2 fg3_made; 1Q 01:00 B b1 other_foul; 1Q 00:00 A a2 OUT; 1Q 00:00 B b1 OUT
    2Q 10:00 A a1 IN; 2Q 10:00 B b1 IN; 2Q 07:00 B b1 dunk_made; 2Q 04:00 A a1 fg2_missed
    2Q 03:58 B b2 steals; 2Q 00:00 A a1 OUT
    OT 05:00 A a1 IN; OT 01:00 A a1 fg3_made; OT 00:00 A a1 OUT
"""


def create_group_limit_session(
    spark: SparkSession, max_group_rows: int
) -> SparkSession:
    session = spark.newSession()
    for setting, value in ((MAX_GROUP_ROWS, max_group_rows), (MAX_BROADCAST_ROWS, 2)):
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def log(text: str, game_key: str = "S1N1", **extra_fields) -> list[dict]:
    """Parse ``period clock team player event`` entries into play records.

    A player of ``-`` becomes null, and ``event`` may be a flag name.
    """
    plays = []
    for seq, entry in enumerate(
        filter(str.strip, text.replace("\n", ";").split(";")), 1
    ):
        period, clock, team, player, event = entry.split()
        if event.upper() in ("IN", "OUT"):
            content = {"action": SUBSTITUTION, "sub": event}
        else:
            content = (
                {"other": event}
                if event == "timeout"
                else {"action": ACTION_WORDS.get(event, event)}
            )
        base_fields = {
            "game_key": game_key,
            "seq": seq,
            "period": period,
            "clock": clock,
            "team": team,
        }
        plays.append(
            {
                **base_fields,
                "player": None if player == "-" else player,
                "logged_at": timestamp_at(seq),
                **content,
                **extra_fields,
            }
        )
    return plays


def make_random_plays_df(
    spark: SparkSession,
    path: Path,
    n_games: int,
    n_plays: int = 500,
    schema: str = "plays",
) -> DataFrame:
    """Write synthetic games, ten per season, to a Parquet file and read them back.

    Player names are random so that shuffle compression cannot shrink them.
    """
    rng, plays = Random(1), []
    for game_index in range(n_games):
        text = ";".join(
            f"1Q 05:00 A {rng.randbytes(32).hex()} fouls" for _ in range(n_plays)
        )
        plays += log(
            text,
            f"S{game_index // 10 + 1}N{game_index % 10}",
            crawl_id=game_index,
            crawled_at=START_TIME,
        )
    pq.write_table(make_arrow_table(schema, plays), path)
    return spark.read.parquet(str(path))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_page_html(
    content: str, home: str = "A", away: str = "B", date: str = "2022.10.08 (토)"
) -> str:
    teams = "".join(
        f"<div><div><h6>{name}</h6></div></div>" for name in (home, "VS", away)
    )
    return (
        '<!DOCTYPE html><html><body><h6>decoy</h6><div id="container"><div>'
        f"<ul><li></li><li><ul><li></li><li><span>{date}</span></li></ul></li></ul><div></div><div></div>"
        f"<div><div><div></div><div><div>{teams}</div></div></div></div>{content}</div></div></body></html>"
    )


def make_commentary_html(*cells, **header) -> str:
    """Build a commentary page from cells given oldest first. Each cell is a tuple of items or a home team message."""
    items = [
        (cell, "05:00", "") if isinstance(cell, str) else cell
        for cell in reversed(cells)
    ]
    body = "".join(
        f"<tr><td><ul><li>{'</li><li>'.join(cell)}</li></ul></td></tr>"
        for cell in items
    )
    return make_page_html(
        f"<div><div></div><div><div><table><tbody>{body}</tbody></table></div></div></div>",
        **header,
    )


def make_box_score_html(players, stat: str = "PTS", **header) -> str:
    """Build a box score page that lists the same (name, value) pairs for both teams."""
    roster = (
        '<table><thead><tr><th colspan="2" rowspan="2">No</th><th rowspan="2">Name</th></tr><tr></tr></thead><tbody>'
        + "".join(
            f"<tr><td></td><td>00</td><td>{name}</td></tr>" for name, _ in players
        )
        + '</tbody><tfoot><tr><td colspan="3">합계</td></tr></tfoot></table>'
    )
    stats = (
        f'<table><thead><tr><th rowspan="2">{stat}</th></tr><tr></tr></thead><tbody>'
        + "".join(f"<tr><td>{value}</td></tr>" for _, value in [*players, ("", 0)])
        + "</tbody></table>"
    )
    team_section = (
        f"<div><div></div><div><div>{roster}</div><div>{stats}</div></div></div>"
    )
    return make_page_html(f"<div></div>{team_section}{team_section}", **header)


def make_game_page_row(
    page_id: int,
    game_key: str,
    view: str,
    html: str | None,
    seconds: float | None = None,
) -> tuple:
    """Build a ``game_pages`` row. The fetch time increases with ``page_id`` unless ``seconds`` is given."""
    tab, period = ("boxscore", None) if view == "boxscore" else ("commentary", view)
    return (
        page_id,
        game_key,
        tab,
        period,
        timestamp_at(page_id if seconds is None else seconds),
        html,
    )
