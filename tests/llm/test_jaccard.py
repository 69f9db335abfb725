import itertools
import random
import re

import pytest

from courtside.llm.jaccard import find_jaccard_groups, find_jaccard_links
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    find_component_roots,
    generate_text,
    words_of,
)
from tests.rows import make_df


def build_shingle_set(text, n):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    return [
        (i, j)
        for i, j in itertools.combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[i] & shingle_sets[j]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
    ]


def make_near_duplicate_texts():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    for size in (12, 40, 75, 150, 300, 620):
        variants = [generate_text(rng, size)]
        for _ in range(22):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + size // 60)
                )
            )
        texts += variants
    # Increasingly long prefixes of one text produce many pairs at or near the threshold.
    words = generate_text(rng, 60).split()
    texts += [
        " ".join(words[:end]) for end in (*range(1, 13), 20, 22, 25, 29, 38, 42, 44, 54)
    ]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 150),
        *[" ".join(rng.choices("xyz", k=70)) for _ in range(25)],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_match_brute_force(spark, n, percent):
    texts = make_near_duplicate_texts()
    shingle_sets = [build_shingle_set(text, n) for text in texts]
    expected = find_component_roots(
        range(len(texts)), brute_force_similar_pairs(shingle_sets, percent)
    )
    actual = collect_by_id(
        find_jaccard_groups(create_documents_df(spark, texts), n, percent / 100)
    )
    assert {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), root) for doc_id, root in expected.items()
    }


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [build_shingle_set(text, 3) for text in texts]
    links, membership = find_jaccard_links(create_documents_df(spark, texts), 3, 0.9)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert {
        doc_id: row["class_id"] for doc_id, row in collect_by_id(membership).items()
    } == dict(enumerate(class_ids))
    assert sorted(map(tuple, links.collect())) == [
        (
            i,
            j,
            pytest.approx(
                len(shingle_sets[i] & shingle_sets[j])
                / len(shingle_sets[i] | shingle_sets[j])
            ),
        )
        for i, j in brute_force_similar_pairs(shingle_sets, 90)
        if (class_ids[i], class_ids[j]) == (i, j)
    ]


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (5, "a b c d e f"),
        (5, "a b c d e f"),
        (None, "a b c d e f"),
        (9, "A b c d e f"),
        (7, None),
        (7, None),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, size string, component_id string",
        [(*row, "x", "y") for row in rows],
    )
    assert sorted(map(tuple, find_jaccard_groups(docs).collect())) == [
        (5, 2, 5, 5),
        (7, 0, 7, 7),
        (9, 2, 5, 5),
    ]


def test_empty_table(spark):
    assert find_jaccard_groups(create_documents_df(spark, [])).collect() == []
