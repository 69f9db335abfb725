"""Team and player history across all seasons. Histories are unbounded, so each is split across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from courtside.functions.keys import game_date
from courtside.functions.measures import one_if
from courtside.operators.scores import unpivot_sides, game_results, margin
from courtside.operators.summaries import player_game_totals, player_totals
from courtside.scaling.running import (
    preceding_max,
    group_sum,
    partition_by_range,
    previous_non_null,
    running_count,
    running_sum,
    with_running_aggregates,
)

CALENDAR_ORDER = ("game_date", "game_key")

_GAMES_PER_CHUNK = 1000


def join_game_dates(df: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``game_date`` to each row, dropping rows whose game has no date."""
    return df.join(games.select("game_key", game_date()).dropna(), "game_key")


def _with_rolling_means(
    careers: DataFrame, window_size: int, **source_columns: str
) -> DataFrame:
    """Add rolling means over each player's last ``window_size`` games, ordered by ``game_no``.

    Each career is split into chunks. A chunk's last games are copied into the next so its windows are complete.
    """
    chunk_size = max(_GAMES_PER_CHUNK, window_size)
    primary_chunk, overlap_chunk = (
        floor((col("game_no") + offset) / chunk_size) for offset in (0, window_size - 1)
    )
    rolling_window = (
        Window.partitionBy("team", "player", "stretch")
        .orderBy("game_no")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        careers.withColumn("stretch", explode(sequence(primary_chunk, overlap_chunk)))
        .withColumns(
            {
                name: avg(source).over(rolling_window)
                for name, source in source_columns.items()
            }
        )
        .filter(col("stretch") == primary_chunk)
    )


def player_rolling_form(
    plays: DataFrame, games: DataFrame, window_size: int = 5
) -> DataFrame:
    """Return each player's game log with rolling means over ``window_size`` games, career points and rest days."""
    player_keys = ["team", "player"]
    game_log = join_game_dates(player_totals(plays, periods=False), games).select(
        *player_keys, *CALENDAR_ORDER, "points", "plus_minus"
    )
    careers = with_running_aggregates(
        partition_by_range(game_log, player_keys, CALENDAR_ORDER),
        player_keys,
        CALENDAR_ORDER,
        game_no=running_count(),
        career_points=running_sum("points"),
        earlier_best=preceding_max("points"),
        previous_date=previous_non_null("game_date"),
    )
    return _with_rolling_means(
        careers, window_size, form_points="points", form_plus_minus="plus_minus"
    ).select(
        "game_key",
        *player_keys,
        "game_date",
        col("game_no").cast("int"),
        "points",
        "form_points",
        "form_plus_minus",
        "career_points",
        coalesce(col("points") > col("earlier_best"), lit(True)).alias("career_high"),
        datediff("game_date", "previous_date").alias("rest_days"),
    )


def team_streaks(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return each team's streaks of consecutive wins (``W``), losses (``L``) or draws (``D``)."""
    outcome = when(margin() > 0, "W").when(margin() < 0, "L").otherwise("D")
    dated_results = game_results(plays, games).filter(col("game_date").isNotNull())
    team_games = unpivot_sides(dated_results, "points").select(
        "team", *CALENDAR_ORDER, outcome.alias("outcome")
    )
    team_games = with_running_aggregates(
        partition_by_range(team_games, ["team"], CALENDAR_ORDER),
        ["team"],
        CALENDAR_ORDER,
        before=previous_non_null("outcome"),
    )
    new_streak_flag = one_if(~col("outcome").eqNullSafe(col("before")))
    game_sort_key = struct(*CALENDAR_ORDER)
    return (
        with_running_aggregates(
            team_games,
            ["team"],
            CALENDAR_ORDER,
            streak_no=running_sum(new_streak_flag),
            n_streaks=group_sum(new_streak_flag),
        )
        .groupBy("team", "streak_no", "n_streaks", "outcome")
        .agg(
            count("*").alias("games"),
            F.min(game_sort_key).alias("first"),
            F.max(game_sort_key).alias("last"),
        )
        .select(
            "team",
            col("streak_no").cast("int"),
            "outcome",
            "games",
            col("first.game_key").alias("first_game_key"),
            col("last.game_key").alias("last_game_key"),
            col("first.game_date").alias("start_date"),
            col("last.game_date").alias("end_date"),
            (col("streak_no") == col("n_streaks")).alias("ongoing"),
        )
    )


def team_record_book(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's best single-game performances. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("team", "category").orderBy(
        desc("amount"), "game_key", "player"
    )
    return (
        player_game_totals(plays)
        .unpivot(
            ["team", "player", "game_key"],
            ["points", "rebounds", "assists"],
            "category",
            "amount",
        )
        .filter(col("amount") > 0)
        .select(
            "team",
            "category",
            row_number().over(rank_window).alias("rank_no"),
            "player",
            "game_key",
            "amount",
        )
        .filter(col("rank_no") <= top_n)
    )


def head_to_head(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return each team's all-time record against each opponent, with their latest dated game."""
    return (
        unpivot_sides(game_results(plays, games), "points")
        .groupBy("team", "opponent")
        .agg(
            count("*").alias("games"),
            count_if(margin() > 0).alias("wins"),
            count_if(margin() < 0).alias("losses"),
            avg(margin()).alias("avg_margin"),
            F.max(when(col("game_date").isNotNull(), struct(*CALENDAR_ORDER))).alias(
                "last"
            ),
        )
        .withColumns(
            {"last_game_key": col("last.game_key"), "last_date": col("last.game_date")}
        )
        .drop("last")
    )
