"""Read spreadsheet logs saved as UTF-8 CSV, with a header row and the ``sheet_rows`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from courtside.sources.csv_records import read_records
from courtside.storage import materialize
from courtside.vocabulary import LOG_HEADERS

CORRUPT_RECORD_COLUMN = "malformed_record"

_COLUMNS = ["game_key", "seq", *LOG_HEADERS]


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every file, putting the text of malformed records in ``CORRUPT_RECORD_COLUMN``.

    A record is malformed if it has the wrong number of fields, no valid ``seq``, or an unclosed quote. An invalid
    header raises ``ValueError``. Field values are preserved exactly, except that empty strings become null.
    """
    records = materialize(read_records(spark, folder))
    is_header = col("line_no") == 0
    if invalid_header := records.filter(
        is_header & ~transform("fields", lower).eqNullSafe(lit(_COLUMNS))
    ).first():
        raise ValueError(
            f"the header does not conform to {_COLUMNS} in {invalid_header['file']}"
        )
    columns = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(_COLUMNS)
    }
    columns["seq"] = columns["seq"].try_cast("long")
    is_valid = (
        (array_size("fields") == len(_COLUMNS))
        & columns["seq"].isNotNull()
        & col("unclosed").isNull()
    )
    columns[CORRUPT_RECORD_COLUMN] = when(
        ~is_valid.eqNullSafe(True), coalesce("unclosed", concat_ws(",", "fields"))
    )
    return records.filter(~is_header).select(
        [column.alias(name) for name, column in columns.items()]
    )
