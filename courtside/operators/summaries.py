"""Team and player box scores computed from a log, which may be plays or an analysis sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc,
    explode,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from courtside.functions.clock import format_duration, within_game_time
from courtside.functions.keys import season_key
from courtside.functions.measures import (
    has_measures,
    is_countable,
    measure_sums,
    sum_columns,
)
from courtside.functions.shooting import report_columns
from courtside.functions.tallies import seq_block, tally
from courtside.functions.text import ColumnOrName, or_placeholder
from courtside.operators.on_court import (
    PLAYER_SCOPE_KEYS,
    TEAM_SCOPE_KEYS,
    court_totals,
)
from courtside.scaling.games import distinct_plays, deduplicate_log, per_game
from courtside.vocabulary import MEASURES, REPORT_HEADERS, TOTAL, TOTAL_LABEL

# The default bounds cover regulation time and exclude overtime.
DEFAULT_RANGE = {"start_q": "1Q", "start_t": "10:00", "end_q": "4Q", "end_t": "00:00"}

ROLLUP_GRAINS = {
    "team_all": ("team",),
    "team_season": ("team", "season_key"),
    "team_game": ("team", "season_key", "game_key"),
    "team_period": ("team", "season_key", "game_key", "period"),
    "player_game": ("team", "season_key", "game_key", "player"),
    "player_period": ("team", "season_key", "game_key", "period", "player"),
}


def filter_countable(log: DataFrame) -> DataFrame:
    """Return the rows counted in reports, excluding notices and "other" fouls."""
    return log.filter(is_countable(log))


def _row_no(*order_by: ColumnOrName) -> Column:
    """Number the rows within each game's report, avoiding the shuffle that a global sort would require."""
    return (
        row_number()
        .over(Window.partitionBy("game_key").orderBy(*order_by))
        .alias("row_no")
    )


def _measure_totals(log: DataFrame, *keys: str) -> DataFrame:
    return (
        distinct_plays(filter_countable(log))
        .groupBy("game_key", *keys)
        .agg(*measure_sums(log))
    )


def period_subtotals(
    totals: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum partial measure totals by game, ``scope`` and ``keys``, and compute any extra aggregates."""
    scoped_totals = totals.withColumn("scope", explode(array("period", lit(TOTAL))))
    return scoped_totals.groupBy("game_key", "scope", *keys).agg(
        *sum_columns(*MEASURES), *extra_aggregates
    )


def partial_team_totals(plays: DataFrame) -> DataFrame:
    """Compute partial totals and their ``last_seq`` per team and period. Also supports streaming input."""
    grouped_plays = filter_countable(plays).groupBy(
        "game_key", "period", "team", seq_block()
    )
    return grouped_plays.agg(*map(tally, MEASURES), F.max("seq").alias("last_seq"))


def _build_team_report(totals: DataFrame) -> DataFrame:
    return period_subtotals(totals, ["team"]).select(
        *TEAM_SCOPE_KEYS, _row_no("scope", "team"), *report_columns()
    )


def team_summary(log: DataFrame) -> DataFrame:
    """Return each team's box score per period and in total, numbered in report order."""
    if has_measures(log):
        return _build_team_report(_measure_totals(log, "period", "team"))
    return _build_team_report(partial_team_totals(log).repartition("game_key"))


def _filter_player_rows(log: DataFrame) -> DataFrame:
    return log.filter(col("player").isNotNull())


def player_game_totals(log: DataFrame) -> DataFrame:
    """Aggregate the 17 measures by game, team and player, and add the season key."""
    return _measure_totals(_filter_player_rows(log), "team", "player").withColumn(
        "season_key", season_key()
    )


def player_totals(
    log: DataFrame, periods: bool = True, games_fit: bool = False
) -> DataFrame:
    """Compute the 17 measures, ``seconds_played`` and ``plus_minus`` per player and scope.

    If ``periods`` is false, only the ``TOTAL`` scope is returned.
    """
    return _filter_player_rows(
        court_totals(
            filter_countable(log), periods, tuple(MEASURES), games_fit=games_fit
        )
    ).drop("open_stints")


def player_summary(log: DataFrame, games_fit: bool = False) -> DataFrame:
    """Return each player's box score per period and in total, numbered by descending points within each team."""
    return player_totals(log, games_fit=games_fit).select(
        *PLAYER_SCOPE_KEYS,
        _row_no("scope", "team", desc("points"), desc("plus_minus"), "player"),
        "seconds_played",
        format_duration("seconds_played").alias("time_played"),
        *report_columns(),
        "plus_minus",
    )


def summarize(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the team report and the player report."""
    return team_summary(log), player_summary(log)


def summarize_distinct(
    log: DataFrame, games_fit: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Like ``summarize``, but requires a deduplicated log so team totals can be pre-aggregated before any shuffle."""
    totals = (
        filter_countable(log)
        .groupBy("game_key", "period", "team")
        .agg(*measure_sums(log))
    )
    return _build_team_report(totals.repartition("game_key")), player_summary(
        log, games_fit
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report for display: by game, then by ``row_no`` if present, otherwise by scope, team and player."""
    sort_keys = (
        ["game_key", "row_no"] if "row_no" in report.columns else PLAYER_SCOPE_KEYS
    )
    return report.orderBy(*[key for key in sort_keys if key in report.columns])


def union_reports(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Union the team and player reports, with a ``report`` column identifying each row's source."""
    combined = players.withColumn("report", lit("player")).unionByName(
        teams.withColumn("report", lit("team")), allowMissingColumns=True
    )
    key_columns = ["game_key", "report", "row_no"]
    return combined.select(
        *key_columns, *[name for name in players.columns if name not in key_columns]
    )


def report_grids(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Convert both reports to spreadsheet records (``game_key, report, line_no, fields``).

    Line 0 contains the Korean headers.
    """

    def build_grid(name: str, report: DataFrame) -> DataFrame:
        column_headers = {
            column: header
            for column, header in REPORT_HEADERS.items()
            if column in report.columns
        }
        header = struct(
            lit(0).alias("line_no"), lit(list(column_headers.values())).alias("fields")
        )
        line = struct(
            col("row_no").alias("line_no"),
            array(*map(or_placeholder, column_headers)).alias("fields"),
        )
        records = when(col("row_no") == 1, array(header, line)).otherwise(array(line))
        labelled_report = report.replace(TOTAL, TOTAL_LABEL, "scope")
        return labelled_report.select(
            "game_key", lit(name).alias("report"), inline(records)
        )

    return build_grid("team", teams).union(build_grid("player", players))


def player_between(log: DataFrame, player: str, **game_times: str) -> DataFrame:
    """Return one player's box score between two game times, for each game in the log.

    The bounds are ``start_q``, ``start_t``, ``end_q`` and ``end_t``; see ``DEFAULT_RANGE`` for defaults.
    """
    if unknown_keys := game_times.keys() - DEFAULT_RANGE.keys():
        raise TypeError(f"unknown game times: {sorted(unknown_keys)}")
    in_range = within_game_time(*map(lit, {**DEFAULT_RANGE, **game_times}.values()))
    totals = _measure_totals(
        log.filter((col("player") == player) & in_range), "team", "player"
    )
    return totals.select("game_key", "team", "player", *report_columns())


@per_game
def _range_totals(log: DataFrame, questions: DataFrame) -> DataFrame:
    join_keys = ["game_key", "player"]
    requested_plays = filter_countable(log).join(
        questions.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        deduplicate_log(requested_plays)
        .join(questions, join_keys)
        .filter(within_game_time(*map(col, DEFAULT_RANGE)))
        .groupBy(*questions.columns, "team")
        .agg(*measure_sums(log))
    )


def player_range_summary(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ``player_between`` box score for each row in a table of requests.

    Players with the same name get one row per team, and unmatched requests produce no rows.
    Duplicate requests are computed only once.
    """
    join_keys = ["game_key", "player", *DEFAULT_RANGE]
    requests = requests.fillna(DEFAULT_RANGE)
    totals = _range_totals(log, requests.select(*join_keys).distinct())
    return requests.join(totals, join_keys).select(
        "request_id", "team", "game_key", "player", *report_columns()
    )


def measure_rollup(log: DataFrame) -> DataFrame:
    """Roll up the 17 measures from the finest grain to each of the ``ROLLUP_GRAINS``."""
    keys = ROLLUP_GRAINS["player_period"]
    base_totals = _measure_totals(log, "period", "team", "player")
    grain_names = create_map(
        *[
            lit(item)
            for grain, grain_keys in ROLLUP_GRAINS.items()
            for item in (
                sum(
                    1 << bit
                    for bit, key in enumerate(reversed(keys))
                    if key not in grain_keys
                ),
                grain,
            )
        ]
    )
    return (
        base_totals.withColumn("season_key", season_key())
        .groupingSets(list(ROLLUP_GRAINS.values()), *keys)
        .agg(
            grain_names[grouping_id().cast("int")].alias("grain"),
            *sum_columns(*MEASURES),
        )
        .filter(col("grain").startswith("team") | col("player").isNotNull())
        .select("grain", *keys, *MEASURES)
    )
