"""Crawl state: the game manifest, the fetch backlog and the latest successful fetch of each view."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    rtrim,
    sequence,
    struct,
    when,
)

from courtside.scaling.sizes import is_broadcastable
from courtside.vocabulary import (
    BOXSCORE_TAB,
    COMMENTARY_TAB,
    GAMES_PER_SEASON,
    OVERTIME,
    PERIODS,
    QUARTERS,
    WHITE_SPACE,
)

VIEW_KEYS = ["game_key", "view_name"]

_GAMES_PER_CHUNK = 10_000


def view_name() -> Column:
    """Return the view name of a fetch: ``boxscore``, a commentary period, or null for anything else."""
    tab, period = col("tab"), col("period")
    return when(tab == BOXSCORE_TAB, tab).when(
        (tab == COMMENTARY_TAB) & period.isin(*PERIODS), period
    )


def is_loaded() -> Column:
    """Check that a fetch holds a complete game page, not an error page or truncated HTML. Never null."""
    html = col("html")
    is_complete = html.endswith("</html>") | rtrim(html, lit(WHITE_SPACE)).endswith(
        "</html>"
    )
    return html.isNotNull() & is_complete & html.contains('id="container"')


def fetch_version() -> Column:
    """Return the sort key for a view's fetches: fetch time, with page id as the tiebreaker."""
    return struct("fetched_at", "page_id")


def game_manifest(seasons: DataFrame) -> DataFrame:
    """Generate the key and URL of every game in the given seasons. Long seasons are exploded across several tasks."""
    n_games = coalesce("n_games", lit(GAMES_PER_SEASON)).cast("long")
    chunk_start = col("first_game")
    game_key = concat("season_key", col("game_no").cast("string"))
    return (
        seasons.filter(n_games >= 1)
        .withColumn(
            "first_game", explode(sequence(lit(1), n_games, lit(_GAMES_PER_CHUNK)))
        )
        .repartition("season_key", "first_game")
        .withColumn(
            "game_no",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _GAMES_PER_CHUNK - 1, n_games)
                )
            ),
        )
        .select(
            "season_key",
            col("game_no").cast("int"),
            game_key.alias("game_key"),
            concat("base_url", game_key).alias("url"),
        )
    )


def extract_for_games(
    pages: DataFrame, games: DataFrame, extract: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``extract`` to the pages of the given games without shuffling HTML in a join.

    A small set of game keys is broadcast to filter the pages first. A larger one is joined after extraction.
    """
    game_keys = games.select("game_key")
    if is_broadcastable(game_keys):
        return extract(pages.join(broadcast(game_keys), "game_key", "left_semi"))
    # Use an inner join because Spark would push a semi-join down below the extraction.
    return extract(pages).join(game_keys.distinct().hint("merge"), "game_key")


def page_scan(
    pages: DataFrame,
    manifest: DataFrame,
    tab: str,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``extract`` to the fetches of one tab for the games in ``manifest``."""
    return extract_for_games(pages.filter(col("tab") == tab), manifest, extract)


def period_pages(pages: DataFrame, include_overtime: bool = True) -> DataFrame:
    """Filter to the commentary fetches of the four quarters and, optionally, overtime."""
    return pages.filter(
        (col("tab") == COMMENTARY_TAB)
        & col("period").isin(*(PERIODS if include_overtime else QUARTERS))
    )


def _aggregate_fetches_by_view(pages: DataFrame) -> DataFrame:
    return (
        pages.withColumn("view_name", view_name())
        .filter(col("view_name").isNotNull())
        .groupBy(*VIEW_KEYS)
        .agg(
            F.max(when(is_loaded(), fetch_version())).alias("current"),
            count("*").alias("fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def current_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each view. A later failed fetch never replaces it."""
    loaded_views = _aggregate_fetches_by_view(pages).filter(col("current").isNotNull())
    return loaded_views.select(
        *VIEW_KEYS, "current.page_id", "current.fetched_at", "fetches"
    )


def crawl_backlog(seasons: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the views of manifest games with no successful fetch. Overtime is included only once attempted."""
    views = game_manifest(seasons).withColumn(
        "view_name", explode(lit([BOXSCORE_TAB, *PERIODS]))
    )
    is_required = (col("view_name") != OVERTIME) | col("fetches").isNotNull()
    return (
        views.join(_aggregate_fetches_by_view(pages), VIEW_KEYS, "left")
        .filter(is_required & col("current").isNull())
        .withColumn("failed_fetches", coalesce("fetches", lit(0)))
        .select(
            "season_key",
            "game_no",
            "view_name",
            "game_key",
            "url",
            "failed_fetches",
            "last_fetched_at",
        )
    )
