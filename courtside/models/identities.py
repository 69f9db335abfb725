"""Player entity resolution: assign one ID per person across teams, seasons and name variants.

A *tenure* is all activity under one canonical name for one team. Tenures with the same name are
ordered by first game, and each is linked as a transfer to its best match among all earlier ones,
unless their playing styles clearly differ. A name that has ever been active on two teams at once is
ambiguous (``has_namesakes``) and gets stricter rules: dates must not overlap, jersey numbers must not
conflict, a matching jersey or enough plays must support the link, and each tenure has at most one successor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    mode,
    sequence,
    struct,
    to_json,
    when,
    year,
)

from courtside.functions.keys import game_date
from courtside.functions.measures import is_action, is_substitution, sum_columns
from courtside.functions.text import trim_white_space
from courtside.models.predecessors import NO_JERSEY, Tenures, find_min_match_costs
from courtside.models.styles import STYLE_FLAGS, style_counts
from courtside.operators.box_scores import box_lines
from courtside.operators.names import normalize_name, group_spellings
from courtside.operators.seasons import MAJOR_CATEGORIES
from courtside.operators.summaries import player_game_totals
from courtside.scaling.components import connected_components
from courtside.scaling.games import distinct_plays
from courtside.scaling.running import (
    preceding_max,
    group_sum,
    partition_by_range,
    running_count,
    with_running_aggregates,
)
from courtside.settings import MAX_GROUP_ROWS
from courtside.storage import materialize
from courtside.vocabulary import FLAGS, NON_PLAYER_NAMES, PLACEHOLDER

_TENURE_KEYS = ["team", "canonical_name"]
_FIRST_GAME_ORDER = ("first_date", *_TENURE_KEYS)

# Matching one tenure costs about as much as processing this many play-by-play rows.
_ROWS_PER_TENURE = 32


def _get_player_appearances(
    plays: DataFrame, box_rows: DataFrame, games: DataFrame
) -> DataFrame:
    """Return one row per game, team and player name found in the play-by-play or a box score."""
    keys = ["game_key", "team", "player"]
    player_events = distinct_plays(plays.filter(is_action(*FLAGS) | is_substitution()))
    play_appearances = player_events.groupBy(*keys).agg(
        count("*").alias("n_plays"), *style_counts()
    )
    box_appearances = box_lines(box_rows, games).select(
        *keys, "jersey_no", lit(1).alias("n_plays")
    )
    return (
        play_appearances.unionByName(box_appearances, allowMissingColumns=True)
        .filter(~trim_white_space("player").isin("", PLACEHOLDER, *NON_PLAYER_NAMES))
        .groupBy(*keys)
        .agg(
            *sum_columns("n_plays", *STYLE_FLAGS), F.min("jersey_no").alias("jersey_no")
        )
        .fillna(0)
        .join(games.select("game_key", game_date()), "game_key", "left")
    )


def _date_range_aggs() -> list[Column]:
    return [
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    ]


def _find_ambiguous_names(appearances: DataFrame) -> DataFrame:
    """Find names with overlapping tenures. Each July-June year is checked separately, as players may rejoin a team."""
    season_year = year(add_months("game_date", -6)).alias("year")
    date_ranges = (
        appearances.filter(col("game_date").isNotNull())
        .groupBy("name", season_year, *_TENURE_KEYS)
        .agg(*_date_range_aggs())
    )
    keys = ["name", "year"]
    date_ranges = with_running_aggregates(
        partition_by_range(date_ranges, keys, _FIRST_GAME_ORDER),
        keys,
        _FIRST_GAME_ORDER,
        busy_until=preceding_max("last_date"),
    )
    overlapping = date_ranges.filter(col("first_date") <= col("busy_until"))
    return overlapping.select("name", lit(True).alias("has_namesakes")).distinct()


def _match_block_pair(rows: pa.Table) -> pa.Table:
    """Find the best match in block ``low`` for each tenure in block ``high``, dropping unmatched tenures."""
    rows = rows.sort_by("rank")
    jersey_codes = (
        rows["jersey_no"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(NO_JERSEY)
    )
    numeric_cols = (
        rows["rank"],
        rows["first_date"].cast(pa.int32()),
        rows["last_date"].cast(pa.int32()),
        jersey_codes,
    )
    styles = np.column_stack([rows[name].to_numpy() for name in STYLE_FLAGS]).astype(
        np.float64
    )
    tenures = Tenures(*(values.to_numpy() for values in numeric_cols), styles)
    later_idx, earlier_idx = (
        np.flatnonzero(rows["block"].to_numpy() == rows[block_col][0].as_py())
        for block_col in ("high", "low")
    )
    best_costs = find_min_match_costs(
        tenures[later_idx], tenures[earlier_idx], rows["has_namesakes"][0].as_py()
    )
    later_idx = later_idx[np.isfinite(best_costs[:, 0])]
    best_costs = best_costs[np.isfinite(best_costs[:, 0])]
    return (
        rows.select(["tenure", "has_namesakes"])
        .take(later_idx)
        .append_column(
            "earlier",
            rows["tenure"].take(np.searchsorted(tenures.rank, best_costs[:, -1])),
        )
        .append_column(
            "doubt", pa.array(best_costs[:, :-1].tolist(), pa.list_(pa.float64()))
        )
    )


def _candidates(tenures: DataFrame) -> DataFrame:
    """Return the best ``earlier`` match and its cost (``doubt``) per ``tenure`` and block of same-name tenures."""
    rank_aggs = {"rank": running_count(), "n_tenures": group_sum(lit(1))}
    ranked = with_running_aggregates(
        partition_by_range(tenures, ["name"], _FIRST_GAME_ORDER),
        ["name"],
        _FIRST_GAME_ORDER,
        **rank_aggs,
    )
    block_size = -(-MAX_GROUP_ROWS.of(tenures.sparkSession) // _ROWS_PER_TENURE)
    block, last_block = (floor((col(name) - 1) / block_size) for name in rank_aggs)
    block_pairs = ranked.filter(col("n_tenures") > 1).withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    block_pairs = block_pairs.select(
        *(
            "name",
            "rank",
            "first_date",
            "last_date",
            "jersey_no",
            "has_namesakes",
            "style.*",
        ),
        struct(*_FIRST_GAME_ORDER).alias("tenure"),
        block.alias("block"),
        least(block, "other").alias("low"),
        greatest(block, "other").alias("high"),
    )
    key_type = block_pairs.schema["tenure"].dataType.simpleString()
    schema = f"doubt array<double>, tenure {key_type}, earlier {key_type}, has_namesakes boolean"
    return block_pairs.groupBy("name", "low", "high").applyInArrow(
        _match_block_pair, schema
    )


def _find_transfer_links(tenures: DataFrame) -> DataFrame:
    """Link each ``tenure`` to its ``earlier`` predecessor. Both are keyed by first game date, team and name."""
    candidates = _candidates(tenures.filter(col("first_date").isNotNull()))

    def select_best_links(links: DataFrame, *keys: Column | str) -> DataFrame:
        return (
            links.groupBy(*keys)
            .agg(F.min(struct(*candidates.columns)).alias("link"))
            .select("link.*")
        )

    return select_best_links(
        select_best_links(candidates, "tenure"),
        "earlier",
        when(~col("has_namesakes"), col("tenure")),
    )


def player_identities(
    plays: DataFrame, box_rows: DataFrame, games: DataFrame
) -> DataFrame:
    """Resolve each ``team`` and ``player`` pair to a person, with the tenure's date range and jersey number.

    ``link`` is ``first_team`` or ``transfer``. ``person_id`` is a hash of the person's first tenure.
    Two tenures can be linked regardless of how many other same-name players fall between them.
    """
    appearances = materialize(_get_player_appearances(plays, box_rows, games))
    spellings = group_spellings(appearances).select(
        "player", *_TENURE_KEYS, normalize_name("canonical_name").alias("name")
    )
    spellings = materialize(spellings)
    named_appearances = appearances.join(spellings, ["team", "player"])
    tenures = materialize(
        named_appearances.groupBy("name", *_TENURE_KEYS)
        .agg(
            *_date_range_aggs(),
            mode("jersey_no", True).alias("jersey_no"),
            struct(*sum_columns(*STYLE_FLAGS)).alias("style"),
        )
        .join(_find_ambiguous_names(named_appearances), "name", "left")
        .fillna(False, ["has_namesakes"])
    )
    components = connected_components(
        _find_transfer_links(tenures), [], "tenure", "earlier"
    )
    resolved_tenures = tenures.withColumn("node", struct(*_FIRST_GAME_ORDER)).join(
        components, "node", "left"
    )
    first_tenure = coalesce("root", "node").dropFields("first_date")
    return spellings.join(resolved_tenures, _TENURE_KEYS).select(
        "team",
        "player",
        md5(to_json(first_tenure)).alias("person_id"),
        first_tenure["canonical_name"].alias("person_name"),
        when(col("root").isNull(), "first_team").otherwise("transfer").alias("link"),
        "has_namesakes",
        "jersey_no",
        "first_date",
        "last_date",
    )


def player_careers(plays: DataFrame, identities: DataFrame) -> DataFrame:
    """Aggregate each person's career totals across teams, seasons and name variants."""
    person_lookup = identities.select("team", "player", "person_id", "person_name")
    return (
        player_game_totals(plays)
        .join(person_lookup, ["team", "player"])
        .groupBy("person_id", "person_name")
        .agg(
            count_distinct("team").alias("teams"),
            count_distinct("season_key").alias("seasons"),
            count_distinct("game_key").alias("games"),
            *sum_columns(*MAJOR_CATEGORIES),
        )
    )
