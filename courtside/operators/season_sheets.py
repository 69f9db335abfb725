"""Parse season spreadsheets, whose schemas vary by season, into typed player stat lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    nullif,
    reverse,
    size,
    struct,
    when,
)

from courtside.functions.clock import clock_seconds
from courtside.functions.headers import stat_column
from courtside.functions.keys import game_date
from courtside.functions.text import parse_whole_number
from courtside.scaling.salting import join_lookup
from courtside.vocabulary import DID_NOT_PLAY, PLACEHOLDER, STARTER_MARK, STAT_HEADERS

_MINUTES, *_COUNTS = STAT_HEADERS
_TAG_HEADERS = ["SEASON", "Date", "Team"]
_HEADERS = [*_TAG_HEADERS, "Starting", "No", "Name", *STAT_HEADERS]
_LINE_KEYS = ["season_key", "line_no"]


def _place(header: str) -> Column:
    """Return a header's index, or -1 if absent. Tags use the last match, as they follow any stat of the same name."""
    if header in _TAG_HEADERS:
        position_from_end = nullif(array_position(reverse("fields"), header), lit(0))
        return coalesce(size("fields") - position_from_end, lit(-1)).cast("int")
    return array_position("fields", header).cast("int") - 1


def map_fields_to_columns(records: DataFrame) -> DataFrame:
    """Map ``fields`` to one string column per known header, by name. ``-``, empty and missing cells become null."""
    is_header = col("line_no") == 0
    header_indices = array(*map(_place, _HEADERS))
    layouts = records.filter(is_header).select(
        "season_key", header_indices.alias("places")
    )
    cells = {
        header: get("fields", get("places", index))
        for index, header in enumerate(_HEADERS)
    }
    cleaned_cols = [
        when(~cell.isin("", PLACEHOLDER), cell).alias(header)
        for header, cell in cells.items()
    ]
    return join_lookup(
        records.filter(~is_header), layouts, ["season_key"], ["line_no"]
    ).select(*_LINE_KEYS, *cleaned_cols)


def _parse_stat(header: str) -> Column:
    return (
        clock_seconds(header) if header == _MINUTES else parse_whole_number(header)
    ).cast("int")


def _invalid_cells_array() -> Column:
    def cell_if_invalid(header: str) -> Column:
        cell = struct(lit(header).alias("header"), col(header).alias("cell_text"))
        return when((col(header) != DID_NOT_PLAY) & _parse_stat(header).isNull(), cell)

    return array_compact(array(*map(cell_if_invalid, STAT_HEADERS)))


def find_bad_cells(mapped_records: DataFrame) -> DataFrame:
    """Return each non-null stat cell that fails to parse as a number or time, excluding ``DNP``."""
    return mapped_records.select(
        *_LINE_KEYS, lit("bad_number").alias("reason"), inline(_invalid_cells_array())
    )


def parse_player_lines(mapped_records: DataFrame) -> DataFrame:
    """Parse each record into a player line with typed stats and a count of invalid cells in ``bad_cells``."""
    return mapped_records.select(
        *_LINE_KEYS,
        col("SEASON").alias("season"),
        game_date(when(length("Date") == 10, col("Date"))),
        col("Team").alias("team"),
        col("Starting").eqNullSafe(STARTER_MARK).alias("starter"),
        col("No").alias("jersey_no"),
        col("Name").alias("player"),
        _parse_stat(_MINUTES).alias("seconds_played"),
        *[_parse_stat(header).alias(stat_column(header)) for header in _COUNTS],
        size(_invalid_cells_array()).alias("bad_cells"),
    )
