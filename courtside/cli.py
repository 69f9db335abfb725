"""Command-line interface for running batch jobs, streaming jobs and predefined queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs import archive, event_log, files, reports, seasons
from courtside.operators import summaries
from courtside.plans.catalog import QUERIES
from courtside.session import build_session
from courtside.sources.tables import read_tables, stream_table
from courtside.streaming import ingest, live
from courtside.vocabulary import ROSTER_SIZE

_OPTIONS = {
    "strict": (
        "--strict",
        {
            "action": "store_true",
            "help": "fail on bad input instead of quarantining it",
        },
    ),
    "game_keys": (
        "--game",
        {
            "action": "append",
            "metavar": "KEY",
            "help": "only this game; may be repeated",
        },
    ),
    "overtime": (
        "--no-overtime",
        {"action": "store_false", "help": "leave out overtime"},
    ),
    "roster_size": (
        "--roster-size",
        {"type": int, "default": ROSTER_SIZE, "help": "players listed per side"},
    ),
}

# Command -> (job, input tables, options). Jobs with no input tables read files directly.
_JOBS = {
    "publish-log": (
        event_log.publish_event_log,
        ["game_pages"],
        ["game_keys", "overtime", "strict"],
    ),
    "update-log": (event_log.update_event_log, ["game_pages"], ["strict"]),
    "publish-reports": (reports.publish_game_reports, ["game_pages"], ["strict"]),
    "publish-seasons": (
        seasons.publish_seasons,
        ["seasons", "game_pages"],
        ["roster_size", "strict"],
    ),
    "compact-archive": (archive.compact_archive, ["plays"], []),
    "start-archive": (archive.start_archive, ["plays"], []),
    "merge-crawls": (archive.merge_crawls, ["recrawled_plays"], []),
    "write-totals": (archive.write_season_totals, ["plays"], []),
    "refresh-totals": (archive.refresh_season_totals, ["plays", "recrawled_plays"], []),
    "export-logs": (files.export_event_logs, ["plays"], []),
    "export-seasons": (files.export_seasons, ["box_rows", "games"], []),
    "export-reports": (files.export_reports, ["plays"], []),
    "load-pages": (files.load_page_folder, [], []),
    "import-sheets": (files.import_sheets, [], ["strict"]),
    "import-seasons": (files.import_seasons, [], ["strict"]),
    "report-grids": (reports.publish_grid_reports, [], ["strict"]),
}

# Command -> (streaming job, streaming source table, static lookup tables).
_STREAMS = {
    "stream-pages": (ingest.ingest_pages, "game_pages", []),
    "stream-commentary": (ingest.ingest_commentary, "commentary_cells", ["games"]),
    "stream-box-rows": (ingest.ingest_box_rows, "box_rows", []),
    "stream-crawls": (ingest.ingest_crawls, "recrawled_plays", []),
    "stream-team-summary": (live.live_team_summary, "plays", []),
    "stream-plus-minus": (live.live_plus_minus, "plays", []),
    "stream-activity": (live.live_feed_activity, "plays", []),
    "stream-sessions": (live.live_feed_sessions, "plays", []),
}

_TABLES_HELP = "folder of the input tables"
_OUTPUT_HELP = "new folder for the whole result, as Parquet"


def _get_docstring_summary(function) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courtside", description="Basketball game analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query, and show or store its result."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("source", help=_TABLES_HELP)
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    range_parser = subparsers.add_parser(
        "player-range", help=_get_docstring_summary(summaries.player_between)
    )
    range_parser.add_argument("player")
    range_parser.add_argument("source", help=_TABLES_HELP)
    range_parser.add_argument("--game", dest="game_keys", **_OPTIONS["game_keys"][1])
    range_parser.add_argument("--output", help=_OUTPUT_HELP)
    for name, default in summaries.DEFAULT_RANGE.items():
        range_parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=f"by default {default}"
        )

    for name, (job, tables, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=job.__doc__
        )
        subparser.add_argument(
            "source", help=_TABLES_HELP if tables else "folder of the files to read"
        )
        subparser.add_argument("target", help="folder to write to")
        for option in options:
            flag, settings = _OPTIONS[option]
            subparser.add_argument(flag, dest=option, **settings)
    for name, (stream, _, _) in _STREAMS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(stream), description=stream.__doc__
        )
        subparser.add_argument("source", help=_TABLES_HELP)
        subparser.add_argument(
            "target", help="folder for this stream's tables and checkpoint"
        )
        subparser.add_argument(
            "--interval", help='keep running and poll this often, such as "1 minute"'
        )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, tables, options = _JOBS[args.command]
    inputs = (
        read_tables(spark, args.source, *tables) if tables else [spark, args.source]
    )
    result = job(
        *inputs, args.target, **{option: getattr(args, option) for option in options}
    )
    if isinstance(result, DataFrame):
        result.show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream, source_table, lookup_tables = _STREAMS[args.command]
    inputs = [
        stream_table(spark, args.source, source_table),
        *read_tables(spark, args.source, *lookup_tables),
    ]
    stream(*inputs, args.target, args.interval).query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "query":
        result = QUERIES[args.name](spark, args.source)
    else:
        (plays,) = read_tables(spark, args.source, "plays")
        plays = (
            plays.filter(plays["game_key"].isin(args.game_keys))
            if args.game_keys
            else plays
        )
        time_range = {name: getattr(args, name) for name in summaries.DEFAULT_RANGE}
        result = summaries.player_between(plays, args.player, **time_range)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
    elif args.command in _JOBS:
        _run_job(build_session(), args)
    elif args.command in _STREAMS:
        _run_stream(build_session(), args)
    else:
        _run_query(build_session(), args)
