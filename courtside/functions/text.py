"""Column expressions for parsing and formatting plain text cells."""

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, coalesce, col, explode, lit, when

from courtside.vocabulary import PLACEHOLDER, WHITE_SPACE

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into downstream filters."""
    return explode(array(value))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def trim_white_space(text: ColumnOrName) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse one to nine digits as a long, returning null for anything else, such as ``DNP``."""
    return when(matches(text, "[0-9]{1,9}"), to_column(text).try_cast("long"))


def or_placeholder(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with the spreadsheet placeholder ``-``."""
    return coalesce(to_column(value).cast("string"), lit(PLACEHOLDER))
