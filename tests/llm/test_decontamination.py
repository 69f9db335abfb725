import random
import re
from collections import Counter

import numpy as np
import pytest

from courtside.llm.decontamination import find_contaminated_texts, find_contamination
from courtside.llm.hamming import N_BITS, HammingIndex, compute_hamming_radius
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.rows import make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", list(items))


def find_best_window(text, item):
    def compute_shingle_weights(words):
        weights = Counter()
        for shingle in zip(words, words[1:], words[2:]):
            weights[shingle] += len("".join(shingle).encode())
        return weights

    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    item_weights = compute_shingle_weights(item_words)
    window_weights = [
        compute_shingle_weights(words[start : start + len(item_words)])
        for start in range(max(len(words) - len(item_words), 0) + 1)
    ]
    scores = [
        (window & item_weights).total() / (window | item_weights).total()
        for window in window_weights
    ]
    return scores.index(max(scores)), max(scores)


def collect_matches(df):
    return {
        (doc_id, match["item_id"]): (match["start"], match["similarity"])
        for doc_id, row in collect_by_id(df).items()
        for match in row["matches"]
    }


@pytest.mark.parametrize("radius", [0, 5, 16, 48, N_BITS])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2, size=(40, N_BITS), dtype=np.uint8)
    # Bit flips spread evenly across the blocks are the worst case for the index.
    interleaved = np.arange(N_BITS).reshape(8, -1).T.ravel()
    flip_orders = [interleaved, *(rng.permutation(N_BITS) for _ in range(5))]
    queries = np.concatenate(
        [
            fingerprints ^ (order < n_flips)
            for order in flip_orders
            for n_flips in (radius, radius + 1)
        ]
    )
    index = HammingIndex(np.packbits(fingerprints, axis=1).view(np.uint64), radius)
    actual = index.search(np.packbits(queries, axis=1).view(np.uint64))
    assert np.array_equal(
        actual, np.nonzero((queries[:, None] != fingerprints).sum(axis=2) <= radius)
    )


def test_hamming_radius_grows_with_lower_threshold_or_higher_recall():
    assert (
        compute_hamming_radius(1, 0.99)
        == 0
        < compute_hamming_radius(0.8, 0.99)
        < compute_hamming_radius(0.6, 0.99)
        < compute_hamming_radius(0.6, 0.9999)
        < 64
    )


def test_sharded_index_scans_corpus_once(spark):
    rng = random.Random(5)
    rows_read = spark.sparkContext.accumulator(0)
    preamble = generate_text(rng, 20)
    items = [f"{preamble} {generate_text(rng, 12)}" for _ in range(60)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_documents_df(
        spark, [*items, *(f"{preamble} {generate_text(rng, 30)}" for _ in range(40))]
    )
    benchmark = make_benchmark_df(spark, enumerate(items))
    result = find_contaminated_texts(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        max_index_bytes=2000,
        max_screen_bytes=8,
    )
    assert {
        (row.doc_id, row.item_id) for row in result.collect() if row.similarity == 1
    } == {(n, n) for n in range(60)}
    assert rows_read.value == 100


def test_finds_all_edited_items_near_threshold(spark):
    # Synthetic items, edited so that their similarity is close to the threshold.
    rng = random.Random(3)
    items = [generate_text(rng, rng.randint(25, 40)) for _ in range(400)]
    texts = [
        f"{generate_text(rng, 5)} {apply_random_edits(rng, item, 2)} {generate_text(rng, 5)}"
        for item in items
    ]
    windows = {
        (n, n): find_best_window(*pair) for n, pair in enumerate(zip(texts, items))
    }
    actual = collect_matches(
        find_contamination(
            create_documents_df(spark, texts),
            make_benchmark_df(spark, enumerate(items)),
        )
    )
    assert actual == {
        pair: window for pair, window in windows.items() if window[1] >= 0.6
    }
    assert sum(similarity < 0.7 for _, similarity in actual.values()) > 100


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    items = [generate_text(rng, size) for size in (6, 14, 17, 18, 33, 34, 59, 70)]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {apply_random_edits(rng, item, n_edits)} {generate_text(rng, rng.randrange(20))}"
        for item in items
        for n_edits in (0, 1, 1, 2, 3, 5)
    ]
    windows = {
        (doc_id, item_id): find_best_window(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {pair: window for pair, window in windows.items() if window[1] >= 0.6}
    docs = create_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, enumerate(items))
    actual = collect_matches(find_contamination(docs, benchmark))
    assert actual == expected
    assert (
        collect_matches(find_contamination(docs, benchmark, max_index_bytes=700))
        == actual
    )


def test_text_shorter_than_item_is_compared_in_full(spark):
    item = generate_text(random.Random(4), 38)
    words = item.split()
    texts = [
        " ".join(part)
        for part in (
            words[:-1],
            words[1:],
            words[4:-4],
            words[:19],
            words[19:],
            words[:2],
        )
    ]
    result = find_contamination(
        create_documents_df(spark, texts), make_benchmark_df(spark, [(7, item)])
    )
    assert collect_matches(result) == {
        (doc_id, 7): find_best_window(texts[doc_id], item) for doc_id in range(3)
    }
    assert collect_by_id(result)[0]["matches"][0]["n_words"] == 37


def test_edge_case_texts_and_items(spark):
    rng = random.Random(2)
    item = "Quelle est la capitale de l'Érythrée, et où se trouve-t-elle?"
    halves = ["quelle est la capitale de l", "érythrée et où se trouve t elle"]
    reformatted = "«QUELLE est\nla capitale de l’ÉRYTHRÉE et OÙ se trouve t elle»"
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        reformatted,
        f"{generate_text(rng, 200_000)} {item} {item}",
    ]
    benchmark = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one"), (5, "?!")],
    )
    assert collect_matches(
        find_contamination(create_documents_df(spark, texts), benchmark)
    ) == {
        (len(texts) - offset, item_id): (start, 1.0)
        for offset, start in ((2, 0), (1, 200_000))
        for item_id in (None, 1)
    }


def test_duplicate_rows_and_column_name_collisions(spark):
    docs = make_df(
        spark,
        "doc_id long, text string, matches string, item_id string",
        [(None, "a b c", "x", "y")] * 2,
    )
    actual = find_contamination(
        docs, make_benchmark_df(spark, [(7, "a b c")])
    ).collect()
    assert [(row.item_id, list(map(tuple, row.matches))) for row in actual] == [
        ("y", [(7, 0, 3, 1.0)])
    ] * 2


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            create_documents_df(spark, ["a b c"]), make_benchmark_df(spark, [])
        )
        .first()
        .matches
        == []
    )
