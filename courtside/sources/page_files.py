"""Read saved pages, stored one per UTF-8 file and named ``<page_id>,<game_key>,<tab>[,<period>].html``."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_extract, split, url_decode

from courtside.storage import literal_path

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# By default a file stream ignores files a week older than its newest, but an old crawl may be backfilled at any time.
_MAX_FILE_AGE = "100000d"


def page_file_name(page_id: int, game_key: str, tab: str, period: str | None) -> str:
    """Return the file name a crawler saves a page under. Keys are percent-encoded, so any text round-trips."""
    keys = [str(page_id), game_key, tab] + ([] if period is None else [period])
    return ",".join(quote(key, safe="") for key in keys) + ".html"


def stream_page_files(
    spark: SparkSession, folder: str, max_batch_files: int = 100_000
) -> DataFrame:
    """Stream the pages in a folder and its subfolders with the ``game_pages`` schema, reading each file once.

    Files are read as bytes to preserve line breaks and byte-order marks. ``fetched_at`` is the file's modification time.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_batch_files)
    )
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter="*[0-9],*,*.html",
        maxFileAge=_MAX_FILE_AGE,
    )
    files = reader.load(literal_path(folder))
    keys = split(regexp_extract("path", r"([^/]*)\.html\z", 1), ",")
    page_id, game_key, tab, period = (
        url_decode(get(keys, index)) for index in range(4)
    )
    return files.select(
        page_id.cast("long").alias("page_id"),
        game_key.alias("game_key"),
        tab.alias("tab"),
        period.alias("period"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("html"),
    )
