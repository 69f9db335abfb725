"""Pages are parsed in small batches regardless of the input batch size."""

from unittest import mock

import pyarrow as pa
from pyspark.sql.functions import col, concat, lit, repeat

from courtside.operators.pages import extract_fetches
from tests.rows import (
    timestamp_at,
    make_commentary_html,
    make_game_page_row,
    make_df,
    values,
)


def test_large_page_batch_is_parsed_in_slices(spark):
    pages_df = make_df(
        spark,
        "game_pages",
        [
            make_game_page_row(n, f"G{n}", "1Q", make_commentary_html(f"p{n}"))
            for n in range(300)
        ],
    )
    with mock.patch.object(
        type(pages_df),
        "mapInArrow",
        autospec=True,
        side_effect=type(pages_df).mapInArrow,
    ) as map_spy:
        extract_fetches(pages_df)
    input_df, extract, _ = map_spy.call_args.args
    slices = list(
        extract(
            iter(input_df.toArrow().sort_by("page_id").combine_chunks().to_batches())
        )
    )
    assert max(map(len, slices)) <= 64
    result = [
        (row["page_id"], row["content"]["commentary"])
        for row in pa.Table.from_batches(slices).to_pylist()
    ]
    assert result == [(n, [[f"p{n}", "05:00", ""]]) for n in range(300)]


def test_large_pages_are_sent_to_python_in_small_arrow_batches(spark):
    html = concat(
        repeat(lit(" "), (col("id") + 2**20).cast("int")),
        lit(make_commentary_html("p")),
    )
    columns = {
        "game_key": lit("G1"),
        "tab": lit("commentary"),
        "period": lit("1Q"),
        "fetched_at": lit(timestamp_at(0)),
    }
    pages_df = (
        spark.newSession()
        .range(40, numPartitions=1)
        .withColumns({"page_id": col("id"), "html": html, **columns})
    )
    with mock.patch.object(
        type(pages_df),
        "mapInArrow",
        autospec=True,
        side_effect=type(pages_df).mapInArrow,
    ) as map_spy:
        extract_fetches(pages_df)
    batch_sizes = map_spy.call_args.args[0].mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert values(batch_sizes, "n") == [8] * 5
