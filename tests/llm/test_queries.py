"""Tests for the predefined queries and the pipeline, using the sample corpus plus edge-case rows."""

import html
import re
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from courtside.llm import queries
from courtside.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.sql_check import assert_tables_equal, run_sql

QUERIES_WITH_SQL = ["repeated_passage_report", "trigram_groups", "filter_order_report"]
QUERIES_WITHOUT_SQL = [
    "documents_without_repeated_lines",
    "document_languages",
    "pseudonymized_documents",
    "contamination_report",
    "embedding_groups",
    "source_mix_report",
    "page_main_texts",
]
FIRST_ADDED_ID = 10**6


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("benchmark", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{data_root}/sf0.001/{name}.parquet"),
            folder / f"{name}.parquet",
        )
    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet")
    # A duplicate with different line breaks passes line dedup and must be caught by the Jaccard join.
    rewrapped = " ".join(
        max(docs["text"].to_pylist()[:20], key=lambda text: text.count("\n")).split()
    )
    extra_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([rewrapped, *EDGE_CASE_TEXTS], FIRST_ADDED_ID)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(extra_rows, docs.schema)])
    for colliding_column in ("row", "score", "matches"):
        docs = docs.append_column(colliding_column, docs["source"])
    pq.write_table(docs, folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def given(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def find_contaminated_ids(docs, folder):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    return {
        doc["doc_id"]
        for doc in docs
        if any(item.lower() in (doc["text"] or "").lower() for item in items)
    }


def compute_stage_outputs(spark, folder, docs_df):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs.append(docs_df.toArrow().to_pylist())
    return outputs


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run all queries and pipelines concurrently, since a single query leaves most cores idle."""

    def run(name):
        session = spark.newSession()
        docs_df = session.read.parquet(f"{folder}/documents.parquet")
        if name == "pipeline":
            return compute_stage_outputs(
                session, folder, docs_df.union(docs_df.filter("doc_id < 3"))
            )
        if name == "empty pipeline":
            return compute_stage_outputs(session, folder, docs_df.filter("doc_id < 0"))
        return getattr(queries, name)(session, folder).toArrow()

    names = ["pipeline", "empty pipeline", *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    assert_tables_equal(
        results[name].result(),
        run_sql(queries.get_reference_sql(name), folder, ["documents", "labels"]),
    )


def test_identifies_language_of_held_out_documents(results, given):
    rows = results["document_languages"].result().to_pylist()
    assert len(rows) == len(given)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and given[row["doc_id"]]["lang"]]
    assert sum(
        row["lang_pred"] == given[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.97 * len(held_out)


def test_pseudonymizes_all_emails_phone_numbers_and_ip_addresses(results, given):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for row in results["pseudonymized_documents"].result().to_pylist():
        before, after = (
            pii_pattern.findall(text or "")
            for text in (given[row["doc_id"]]["text"], row["text"])
        )
        assert len(before) == len(after) <= row["n_replaced"] and not set(before) & set(
            after
        )


def test_flags_exactly_the_documents_containing_benchmark_items(results, given, folder):
    flagged_ids = {
        row["doc_id"]
        for row in results["contamination_report"].result().to_pylist()
        if row["contaminated"]
    }
    assert flagged_ids and flagged_ids == find_contaminated_ids(given.values(), folder)


def test_removes_duplicate_lines(results, given):
    rows = results["documents_without_repeated_lines"].result().to_pylist()
    lines = [
        line
        for row in rows
        for line in (row["text"] or "").split("\n")
        if re.search(r"[^\W_]", line)
    ]
    assert len(rows) == len(given) and len(lines) == len(set(lines))
    assert 0 < sum(row["n_lines_removed"] for row in rows) < len(lines) / 2


def test_vectors_without_near_duplicates_form_singleton_components(results, folder):
    rows = results["embedding_groups"].result().to_pylist()
    assert len(rows) == pq.read_table(f"{folder}/embeddings.parquet").num_rows
    assert all(
        row["kept"] and row["component_id"] == row["vec_id"]
        for row in rows
        if not row["n_links"]
    )


def test_mix_upsamples_corpus_to_150_percent(results, given):
    rows = results["source_mix_report"].result().to_pylist()
    assert all(
        row["taken"]
        <= 2 * row["size"]
        == 2 * len(words_of(given[row["doc_id"]]["text"]))
        for row in rows
    )
    assert sum(row["taken"] - 1.5 * row["size"] for row in rows) == pytest.approx(
        0, abs=11
    )


def test_extracts_article_from_every_page(results, folder):
    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in results["page_main_texts"].result().to_pylist()
    }
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        article = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        assert actual[page["page_id"]] == (article, len(article))


def test_each_pipeline_stage_produces_expected_output(results, given, folder):
    *filter_outputs, chunks = results["pipeline"].result()
    assert all(list(docs[0]) == list(given[0]) for docs in filter_outputs)
    lang_filtered, line_deduped, doc_deduped, decontaminated = (
        {doc["doc_id"]: doc for doc in docs} for docs in filter_outputs
    )

    assert all(
        doc_id > FIRST_ADDED_ID for doc_id in given.keys() - lang_filtered.keys()
    )
    assert all(re.search(r"[^\W\d]", doc["text"]) for doc in lang_filtered.values())
    lines = [
        line
        for doc in line_deduped.values()
        for line in doc["text"].split("\n")
        if re.search(r"\w", line)
    ]
    assert len(lines) == len(set(lines)) and all(
        doc["n_chars"] == len(doc["text"]) for doc in line_deduped.values()
    )
    assert FIRST_ADDED_ID in line_deduped.keys() - doc_deduped.keys() and len(
        doc_deduped
    ) == len(filter_outputs[2])
    assert find_contaminated_ids(
        doc_deduped.values(), folder
    ) and not find_contaminated_ids(decontaminated.values(), folder)
    assert doc_deduped.keys() - decontaminated.keys() <= find_contaminated_ids(
        given.values(), folder
    )

    assert all(
        chunk["text"] in decontaminated[chunk["doc_id"]]["text"] for chunk in chunks
    )
    n_words = sum(len(words_of(doc["text"])) for doc in decontaminated.values())
    assert sum(len(words_of(chunk["text"])) for chunk in chunks) == pytest.approx(
        1.5 * n_words, abs=11
    )


def test_pipeline_handles_empty_table(results):
    assert results["empty pipeline"].result() == [[]] * 5
