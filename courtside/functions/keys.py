"""Column expressions derived from game keys and date strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    left,
    length,
    lit,
    rtrim,
    substring,
    translate,
    when,
)

from courtside.functions.text import ColumnOrName, matches

GAME_BLOCK_COLUMN = "game_block"


def season_key(game_key: ColumnOrName = "game_key") -> Column:
    """Derive the season key by stripping the trailing game number from a game key."""
    return rtrim(game_key, lit("0123456789")).alias("season_key")


def game_block(game_key: ColumnOrName = "game_key") -> Column:
    """Derive a partition key for about 1,000 consecutive games of a season: ``S1N12345`` gives ``S1N12``."""
    return left(game_key, greatest(length(season_key(game_key)), length(game_key) - 3))


def extract_date_text(date_text: ColumnOrName = "date_text") -> Column:
    """The date without its weekday: the first ten characters of ``2022.10.08 (토)``."""
    return substring(date_text, 1, 10).alias("date_text")


def game_date(date_text: ColumnOrName = "date_text") -> Column:
    """Parse the leading ``yyyy.MM.dd`` date, returning null if it is malformed or not a calendar date."""
    date_prefix = substring(date_text, 1, 10)
    is_well_formed = matches(date_prefix, r"(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}")
    return when(
        is_well_formed, translate(date_prefix, ".", "-").try_cast("date")
    ).alias("game_date")


def extract_year_text(date_text: ColumnOrName = "date_text") -> Column:
    """Extract the leading four-digit year without validating the rest of the date."""
    year = substring(date_text, 1, 4)
    return when(matches(year, "[0-9]{4}"), year)
