import random

import pytest

from courtside.llm.substrings import find_maximal_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.rows import make_df


def reference_deduplicate_substrings(texts, window=20):
    seen_ngrams, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def make_overlapping_texts():
    rng = random.Random(1)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 25)
    variants = [apply_random_edits(rng, base, 9) for _ in range(12)]
    return [
        *EDGE_CASE_TEXTS,
        base,
        *variants,
        *[apply_random_edits(rng, variant, 3) for variant in variants],
        *[
            f"{generate_text(rng, rng.randrange(4))} {passage}\n{generate_text(rng, 2)}"
            for _ in range(600)
        ],
        *[" ".join(rng.choices("ab", k=700)) for _ in range(8)],
        "echo " * 90,
        "tick tock " * 40,
        " ".join(base.split()[5:24]),
        " ".join(base.split()[5:25]),
        base.upper(),
        f"{generate_text(rng, 170_000)} {base}",
    ]


@pytest.mark.parametrize(("window", "anchor"), [(20, 8), (6, 1)])
def test_remove_repeats_matches_brute_force(spark, window, anchor):
    texts = make_overlapping_texts()
    rows_by_id = collect_by_id(
        remove_repeats(create_documents_df(spark, texts), window, anchor)
    )
    for doc_id, expected_words in enumerate(
        reference_deduplicate_substrings(texts, window)
    ):
        row = rows_by_id[doc_id]
        n_words = len(words_of(texts[doc_id]))
        assert (words_of(row["text"]), row["n_words"], row["n_removed"]) == (
            expected_words,
            n_words,
            n_words - len(expected_words),
        )
    assert [
        rows_by_id[doc_id]["text"] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_reports_maximal_repeat_with_its_source(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 130)
    texts = [
        f"{generate_text(rng, 7)} {passage} {generate_text(rng, 40)}",
        f"{generate_text(rng, 33)} {passage} {generate_text(rng, 5)}",
    ]
    assert [
        tuple(row)
        for row in find_maximal_repeats(create_documents_df(spark, texts)).collect()
    ] == [(1, 33, 130, 0, 7)]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    passage = generate_text(random.Random(3), 30)
    text_with_repeat = f" Intro:\n{passage}\tend\n"
    rows = [
        (1, passage),
        (1, passage),
        (2, text_with_repeat),
        (2, text_with_repeat),
        (2, " "),
        (None, passage),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, n_words string, _working string",
        [(*row, "x", "y") for row in rows],
    )
    actual = (
        remove_repeats(docs_df)
        .orderBy("doc_id", "text")
        .select("doc_id", "text", "n_words", "_working")
        .collect()
    )
    expected = [
        (None, passage, 30),
        *[(1, passage, 30)] * 2,
        (2, " ", 0),
        *[(2, " Intro:\nend\n", 32)] * 2,
    ]
    assert [tuple(row) for row in actual] == [(*row, "y") for row in expected]


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
