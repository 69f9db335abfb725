"""Parse stored HTML into headers, commentary cells and box-score rows.

Pages are parsed in their input partitions, then deduplicated to the latest fetch of each view.
This way the HTML is scanned once and only the much smaller parsed output is shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    get,
    inline,
    make_valid_utf8,
    posexplode,
    row_number,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from courtside.functions.keys import extract_date_text, game_date
from courtside.operators.crawl import VIEW_KEYS, is_loaded, view_name
from courtside.session import apply_default_settings
from courtside.sources import markup
from courtside.sources.tables import repartition_small_input
from courtside.vocabulary import BOXSCORE_TAB

HEADER_COLUMNS = ("home_team", "away_team", "date_text")

_CONTENT_SCHEMA = (
    "home_team string, away_team string, date_text string, commentary array<array<string>>, "
    "tables array<struct<side: string, kind: string, headers: array<struct<top: string, sub: string>>, "
    "rows: array<array<string>>>>"
)

# Page content is many times larger as Python objects than in Arrow, so limit how many pages are in memory at once.
_PAGES_PER_SLICE = 64

# A slice keeps its whole parent batch of HTML in memory, so limit the batch size too.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class PageLayout(NamedTuple):
    """Element paths to a game page's content, relative to the element whose id is ``container``."""

    date_text: str = "div/ul[1]/li[2]/ul/li[2]/span"
    home_team: str = "div/div[3]/div/div[2]/div[1]/div[1]/div/h6"
    away_team: str = "div/div[3]/div/div[2]/div[1]/div[3]/div/h6"
    commentary: str = "div/div[4]/div[2]/div/table/tbody"
    home_roster: str = "div/div[5]/div[2]/div[1]"
    home_stats: str = "div/div[5]/div[2]/div[2]"
    away_roster: str = "div/div[6]/div[2]/div[1]"
    away_stats: str = "div/div[6]/div[2]/div[2]"


DEFAULT_LAYOUT = PageLayout()
BOX_TABLES = [(side, kind) for side in ("home", "away") for kind in ("roster", "stats")]


def _parse_page(html: str | None, tab: str, paths: dict[str, str]) -> dict | None:
    needs_rows = tab == BOXSCORE_TAB or any(
        "/tr" in f"/{path}" for path in paths.values()
    )
    container = (
        markup.page_tree(html, fold_rows=not needs_rows).find(".//*[@id='container']")
        if html
        else None
    )
    if container is None:
        return None
    content = {
        name: markup.clean_text(markup.first_at(container, paths[name]))
        for name in HEADER_COLUMNS
    }
    if tab == BOXSCORE_TAB:
        wrappers = (
            (side, kind, markup.first_at(container, paths[f"{side}_{kind}"]))
            for side, kind in BOX_TABLES
        )
        content["tables"] = [
            (side, kind, *parsed_table)
            for side, kind, wrapper in wrappers
            if wrapper is not None and (table := wrapper.find(".//table")) is not None
            if (parsed_table := markup.table_content(table))
        ]
    elif (body := markup.first_at(container, paths["commentary"])) is not None:
        content["commentary"] = markup.cell_items(body)
    return content


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_SLICE):
            yield batch.slice(start, _PAGES_PER_SLICE)


def extract_fetches(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per fetch, with its HTML replaced by the parsed content.

    Adds ``view_name``, ``loaded``, the header columns, ``commentary`` (the item texts of each cell) and
    ``tables``. Missing content is null, and a table with a malformed header is treated as missing.
    If the session has no Arrow batch size configured, a small one is set and stays in effect afterwards.
    """
    apply_default_settings(pages.sparkSession, _SMALL_BATCH_SETTINGS)
    fetches = pages.withColumns({"view_name": view_name(), "loaded": is_loaded()})
    keys = ["page_id", "game_key", "tab", "view_name", "fetched_at", "loaded"]
    content_schema = StructType.fromDDL(_CONTENT_SCHEMA)
    content_type = to_arrow_type(content_schema)
    paths = layout._asdict()

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            parsed = (
                _parse_page(html.as_py(), tab.as_py(), paths)
                for html, tab in zip(batch["html"], batch["tab"])
            )
            yield batch.select(keys).append_column(
                "content", pa.array(parsed, content_type)
            )

    parseable_html = when(
        col("loaded") & col("view_name").isNotNull(), make_valid_utf8("html")
    )
    return (
        repartition_small_input(fetches.select(*keys, parseable_html.alias("html")))
        .mapInArrow(
            parse_batches, fetches.select(*keys).schema.add("content", content_schema)
        )
        .select(*keys, "content.*")
        .withColumn("date_text", extract_date_text())
    )


def read_pages(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return the ``extract_fetches`` rows for each view's latest loaded fetch and for every failed fetch.

    Each task drops its superseded fetches before the shuffle.
    """
    failed_page_id = when(~col("loaded"), col("page_id"))
    recency_window = Window.partitionBy(*VIEW_KEYS, failed_page_id).orderBy(
        desc("fetched_at"), desc("page_id")
    )
    ranked = extract_fetches(pages, layout).withColumn(
        "age_rank", row_number().over(recency_window)
    )
    return ranked.where(col("age_rank") == 1).drop("age_rank")


def current_fetches(fetches: DataFrame) -> DataFrame:
    """Filter the output of ``read_pages`` to the current page of each view."""
    return fetches.where(col("loaded") & col("view_name").isNotNull())


def filter_complete_headers(fetches: DataFrame) -> DataFrame:
    """Keep the fetches whose header has both teams and a date."""
    return fetches.dropna(subset=list(HEADER_COLUMNS))


def page_headers(fetches: DataFrame) -> DataFrame:
    """Select each page's teams and date. Missing values are null."""
    return fetches.select("page_id", *VIEW_KEYS, *HEADER_COLUMNS, game_date())


def commentary_cells(fetches: DataFrame) -> DataFrame:
    """Return one row per commentary cell with its page header. Text columns are null unless it has three items."""
    items = col("items")
    text_cols = [
        when(size(items) == 3, items[position]).alias(name)
        for position, name in enumerate(("home_text", "clock", "away_text"))
    ]
    page_cols = ["page_id", "game_key", "tab", "period", *HEADER_COLUMNS]
    cells = fetches.withColumnRenamed("view_name", "period").select(
        *page_cols, posexplode("commentary").alias("cell_pos", "items")
    )
    return cells.select(
        *page_cols, "cell_pos", size(items).alias("n_items"), *text_cols
    )


def table_rows(fetches: DataFrame) -> DataFrame:
    """Explode box-score tables into rows with the ``box_rows`` schema plus the page header columns."""
    tables = fetches.select("game_key", *HEADER_COLUMNS, inline("tables")).where(
        size("headers") > 0
    )
    return tables.select(
        "game_key",
        *HEADER_COLUMNS,
        "side",
        "kind",
        "headers",
        posexplode("rows").alias("row_pos", "cells"),
    )


def table_cells(rows: DataFrame) -> DataFrame:
    """Explode each table row into one row per header column."""
    keys = ["game_key", "side", "kind", "row_pos"]
    exploded = rows.select(
        *keys, "cells", posexplode("headers").alias("col_pos", "header")
    )
    return exploded.select(
        *keys, "col_pos", "header.*", get("cells", "col_pos").alias("cell_text")
    )
