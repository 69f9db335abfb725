"""Tests for the pipeline and its individual stages, using synthetic texts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import FOREIGN_TEXTS, generate_text, words_of
from tests.rows import make_arrow_table, make_df, values

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "aeilnt"


def _make_doc_rows(texts):
    return [(doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts]


@pytest.fixture(scope="module")
def item_lines():
    return [generate_text(random.Random(seed), 10, LETTERS) for seed in range(100, 104)]


@pytest.fixture
def folder(tmp_path, item_lines):
    pq.write_table(
        pa.table({"item_id": [1], "text": ["\n".join(item_lines)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_drops_unknown_languages_and_keeps_unlabelled_docs_in_known_languages(
    spark, data_root
):
    sample_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    half_labelled_df = sample_df.selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 0, lang, NULL) AS lang"
    )
    foreign_rows = [
        (-1 - n, text, "en" if n else None) for n, text in enumerate(FOREIGN_TEXTS)
    ]
    docs_df = half_labelled_df.union(
        make_df(spark, "doc_id long, text string, lang string", foreign_rows)
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == values(sample_df, "doc_id")


def test_drops_contaminated_document_when_line_dedup_fragments_benchmark_item(
    spark, folder, item_lines
):
    rng = random.Random(1)
    injected_lines = [item_lines[:1], item_lines[2:3], item_lines, item_lines, []]
    texts = [
        "\n".join([generate_text(rng, 200, LETTERS), *lines])
        for lines in injected_lines
    ]
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, _make_doc_rows(enumerate(texts))),
        f"{folder}/documents.parquet",
    )
    # Line dedup removes the entire benchmark item from document 3, so it is no longer contaminated.
    assert set(values(corpus_pipeline.run(spark, folder), "doc_id")) == {0, 1, 3, 4}


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.keep_known_languages, [None, 1, 2, 2]),
        (corpus_pipeline.drop_repeated_lines, [None, 1, 2, 2]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 3, 4]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2, 2, 3, 4]),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_long_text(
    spark, folder, stage, kept_ids
):
    long_text, short_text, other_text = (
        generate_text(random.Random(size), size, LETTERS) for size in (200_000, 30, 40)
    )
    rows = _make_doc_rows(
        [
            (1, long_text),
            (2, short_text),
            (2, short_text),
            (None, other_text),
            (3, None),
            (4, ""),
        ]
    )
    filtered_df = stage(spark, make_df(spark, DOCS_SCHEMA, rows), folder)
    assert values(filtered_df) == [
        {row[0]: row for row in rows}[doc_id] for doc_id in kept_ids
    ]


def test_duplicate_id_tie_break_is_independent_of_row_order(spark, folder):
    rows = [
        (doc_id, f"text {doc_id}", "xx", source, 6)
        for doc_id, source in zip((1, 1, 2, 2), "abba")
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).coalesce(1)
    assert values(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, folder), "source"
    ) == ["b", "b"]


def test_mix_breaks_ties_by_text_and_chunks_long_documents(spark, folder):
    rows = _make_doc_rows(
        [*zip((1, 1, 2, 2), "abba"), (3, "long " * 100_000), (4, None), (None, "no id")]
    )
    chunks = values(
        corpus_pipeline.mix_sources(
            spark, make_df(spark, DOCS_SCHEMA, rows).coalesce(1), folder
        ),
        "doc_id",
        "text",
    )
    assert {(doc_id, word) for doc_id, text in chunks for word in words_of(text)} == {
        (1, "b"),
        (2, "b"),
        (3, "long"),
    }
    assert sum(len(words_of(text)) for _, text in chunks) == 150_003
