"""Detect name variants that split one player's statistics within a team."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    left,
    lit,
    md5,
    overlay,
    pandas_udf,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
)

from courtside.functions.measures import goes_on_court, sum_columns
from courtside.functions.tallies import seq_block, count_distinct_plays_if
from courtside.functions.text import ColumnOrName, trim_white_space
from courtside.scaling.components import connected_components
from courtside.scaling.games import distinct_plays
from courtside.storage import materialize
from courtside.vocabulary import WHITE_SPACE

_MIN_TYPO_LENGTH = 3
_MAX_TYPO_ROWS = 2
_BUCKET_KEYS = ["team", "pattern"]


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase Unicode NFC without whitespace. Uses a UDF because Spark has no NFC function."""

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFC")
            .str.lower()
            .str.replace(f"[{WHITE_SPACE}]", "", regex=True)
        )

    return normalize(name)


def _link_by_normalized_name(names: DataFrame) -> DataFrame:
    representatives = names.groupBy("team", "folded").agg(
        F.min("player").alias("other")
    )
    return names.join(representatives, ["team", "folded"]).select(
        "team", "player", "other"
    )


def _build_typo_buckets(names: DataFrame) -> DataFrame:
    """Hash each name once per candidate typo position, masking it so that names one typo apart share a ``pattern``.

    Such names have one identical half, so a half is only masked if the other half matches another name's.
    This avoids exploding long notices that were misparsed as names.
    """
    normalized = col("folded")
    length = F.length("folded")
    middle = shiftright(length, 1)
    candidate_ranges = [
        struct(first.alias("first"), last.alias("last"), other_half.alias("other_half"))
        for first, last, other_half in (
            (lit(1), middle, substr(normalized, middle + 1)),
            (middle + 1, length, left(normalized, middle)),
        )
    ]
    halves = names.where(length >= _MIN_TYPO_LENGTH).select(
        "*", inline(array(*candidate_ranges))
    )
    half_keys = ["team", "first", "last", "other_half"]
    # Normalized names contain no spaces, so a space is safe to use as the mask character.
    pattern = md5(overlay(normalized, lit(" "), "position"))
    return (
        halves.join(
            halves.groupBy(*half_keys).count().where(col("count") > 1),
            half_keys,
            "left_semi",
        )
        .withColumn("position", explode(sequence("first", "last")))
        .select("team", pattern.alias("pattern"), "player", "n_games")
    )


def _with_shared_game(pairs: DataFrame, appearances: DataFrame) -> DataFrame:
    """Add ``shared_game``: whether ``player`` and ``other`` ever appear for their team in the same game."""
    pair_keys = ["team", "player", "other"]
    games = appearances.select("team", "player", "game_key")
    shared_game_pairs = (
        pairs.select(*pair_keys)
        .join(games.withColumnRenamed("player", "other"), ["team", "other"])
        .join(games, games.columns, "left_semi")
        .select(*pair_keys, lit(True).alias("shared_game"))
        .distinct()
    )
    return pairs.join(shared_game_pairs, pair_keys, "left").fillna(
        False, ["shared_game"]
    )


def _find_typo_links(names: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return enough links to connect all names that are one typo apart and never share a game.

    Each bucket's rarest name is linked to every eligible member. Only the few names that share a game with
    it are then compared with the rest, so the result is exact without an all-pairs comparison.
    """
    members = materialize(_build_typo_buckets(names))
    rarest = members.groupBy(*_BUCKET_KEYS).agg(
        F.min(struct("n_games", "player"))["player"].alias("other")
    )

    def build_candidate_pairs(anchors: DataFrame) -> DataFrame:
        pairs = members.join(anchors, _BUCKET_KEYS).where(col("player") != col("other"))
        return _with_shared_game(
            pairs.select(*_BUCKET_KEYS, "player", "other"), appearances
        )

    rarest_pairs = materialize(build_candidate_pairs(rarest))
    teammates = rarest_pairs.where("shared_game").select(
        *_BUCKET_KEYS, col("player").alias("other")
    )
    candidate_pairs = rarest_pairs.unionByName(build_candidate_pairs(teammates))
    return candidate_pairs.where(~col("shared_game")).select("team", "player", "other")


def group_spellings(appearances: DataFrame) -> DataFrame:
    """Group each team's name variants, given one row per ``team``, ``player`` and ``game_key`` with ``n_plays``.

    Names are linked if their normalized forms match, or if those differ in one character and the names
    never share a game. Each connected component is a group; its most frequent name is ``canonical_name``.
    """
    name_counts = appearances.groupBy("team", "player").agg(
        *sum_columns("n_plays"), count("*").alias("n_games")
    )
    names = materialize(name_counts.withColumn("folded", normalize_name("player")))
    links = _link_by_normalized_name(names).union(_find_typo_links(names, appearances))
    roots = connected_components(links, ["team"], "player", "other").withColumnRenamed(
        "node", "player"
    )
    members = names.join(roots, ["team", "player"], "left").withColumn(
        "root", coalesce("root", "player")
    )
    groups = members.groupBy("team", "root").agg(
        F.min(struct(-col("n_plays"), "player"))["player"].alias("canonical_name"),
        count("*").alias("group_size"),
    )
    return members.join(groups, ["team", "root"]).select(
        "team", "player", "n_plays", "canonical_name", "group_size"
    )


def player_name_variants(plays: DataFrame) -> DataFrame:
    """Apply ``group_spellings`` to the player names in a play log."""
    player_plays = distinct_plays(plays.where(col("player").isNotNull()))
    return group_spellings(
        materialize(
            player_plays.groupBy("game_key", "team", "player").agg(
                count("*").alias("n_plays")
            )
        )
    )


def resolve_game_spellings(plays: DataFrame) -> DataFrame:
    """Map each logged ``game_key``, ``team`` and ``player`` to a corrected name in the ``meant`` column.

    Names with the same normalized form resolve to its most frequent spelling. A form is a typo if it has at most
    two rows, is not subbed both in and out, and is at Levenshtein distance 1 from a more frequent form.
    """
    team_keys = ["game_key", "team"]
    sub_flags = F.max(goes_on_court()).alias("on"), F.max(~goes_on_court()).alias("off")
    blocks = plays.where(col("player").isNotNull()).groupBy(
        *team_keys, "player", seq_block()
    )
    blocks = blocks.agg(
        count_distinct_plays_if(col("seq").isNotNull()).alias("n_rows"), *sub_flags
    )
    usage_aggs = (
        F.sum("n_rows").alias("n_rows"),
        F.max("on").alias("on"),
        F.max("off").alias("off"),
    )
    names = blocks.groupBy(*team_keys, "player").agg(*usage_aggs)
    names = materialize(names.withColumn("folded", normalize_name("player")))
    top_spelling = F.min(
        struct(-col("n_rows"), trim_white_space("player").alias("name"))
    )["name"]
    forms = names.groupBy(*team_keys, "folded").agg(
        struct((-F.sum("n_rows")).alias("rarity"), top_spelling.alias("name")).alias(
            "form"
        ),
        (
            (F.sum("n_rows") <= _MAX_TYPO_ROWS)
            & ~(F.max("on") & F.max("off")).eqNullSafe(True)
        ).alias("is_suspect"),
    )

    def masked_hashes(n_replaced: int) -> Column:
        positions = sequence(lit(1), F.length("folded") + 1 - n_replaced)
        return transform(
            positions,
            lambda position: md5(overlay("folded", lit(" "), position, n_replaced)),
        )

    # Forms one edit apart differ in length by at most 1. Filtering on this skips long notices misparsed as names.
    n_similar_length = count("*").over(
        Window.partitionBy(*team_keys).orderBy(F.length("folded")).rangeBetween(-1, 1)
    )
    candidates = (
        forms.where(F.length("folded") >= _MIN_TYPO_LENGTH)
        .withColumn("n_alike", n_similar_length)
        .where("n_alike > 1")
    )
    candidates = candidates.withColumn(
        "pattern", explode(concat(masked_hashes(0), masked_hashes(1)))
    )
    best_matches = candidates.groupBy(*team_keys, "pattern").agg(
        F.min("form").alias("likeliest")
    )
    corrections = (
        candidates.where("is_suspect")
        .join(best_matches, [*team_keys, "pattern"])
        .where(col("likeliest.rarity") < col("form.rarity"))
        .groupBy(*team_keys, "folded")
        .agg(F.min("likeliest").alias("likeliest"))
    )
    resolved = names.join(forms, [*team_keys, "folded"]).join(
        corrections, [*team_keys, "folded"], "left"
    )
    return resolved.select(
        *team_keys, "player", coalesce("likeliest.name", "form.name").alias("meant")
    )
