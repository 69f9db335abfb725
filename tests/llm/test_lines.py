import itertools
import random
import re
import time
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_distinct, col, lit, transform, xxhash64

from courtside.llm import linking
from courtside.llm.line_fingerprints import plain_simhashes
from courtside.llm.lines import (
    _SimilarityCriteria,
    remove_repeated_lines,
    find_repeated_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    find_component_roots,
    generate_text,
    uses_python_udf,
)
from tests.rows import make_df, values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def test_flags_lines_at_similarity_threshold_but_not_below(spark):
    # Synthetic lines with evenly spaced edits.
    rng = random.Random(3)
    texts = []
    expected_ids = []
    for size, edit_type in itertools.product(
        (5, 10, 15, 20, 95), ("replaced", "dropped", "added", "too far")
    ):
        words = generate_text(rng, size).split()
        replaced = [f"{word}0" if i % 5 == 2 else word for i, word in enumerate(words)]
        dropped = [word for i, word in enumerate(words) if i % 5 != 2]
        pairs = {
            "replaced": (words, replaced),
            "dropped": (words, dropped),
            "added": (dropped, words),
        }
        texts += map(" ".join, pairs.get(edit_type, (words, ["0", *replaced[1:]])))
        expected_ids += [len(texts) - 1] * (edit_type in pairs)
    assert (
        values(find_repeated_lines(create_documents_df(spark, texts)), "doc_id")
        == expected_ids
    )


@pytest.mark.parametrize(("percent", "n_known_words"), [(40, 150), (50, 60), (80, 4)])
def test_small_vocabulary_matches_brute_force_across_thresholds(
    spark, percent, n_known_words
):
    rng, lines = random.Random(percent), []
    vocabulary = generate_text(rng, n_known_words).split()
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(2, 20))
        lines += [
            words,
            apply_random_edits(
                rng, " ".join(words), len(words) * (100 - percent) // 100
            ).split(),
        ]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(lines), 2)
        if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    expected = [
        node
        for node, root in find_component_roots(range(len(lines)), edges).items()
        if node != root
    ]
    duplicates_df = find_repeated_lines(
        create_documents_df(spark, map(" ".join, lines)), min_similarity=percent / 100
    )
    assert values(duplicates_df, "doc_id") == expected


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    lines = []
    for size in (8, 25, 60, 90):
        variants = [generate_text(rng, size)]
        for _ in range(30):
            variants.append(apply_random_edits(rng, rng.choice(variants), 1))
        # Reordering the words preserves the SimHash, but the line is not a duplicate.
        lines += [*variants, " ".join(reversed(variants[0].split()))]
    rng.shuffle(lines)
    texts = [lines[start : start + 5] for start in range(0, len(lines), 5)]
    docs_df = create_documents_df(spark, map("\n".join, texts))
    nodes = [
        (doc_id, line_no)
        for doc_id, text in enumerate(texts)
        for line_no in range(len(text))
    ]

    def are_similar(left, right):
        words = [
            re.findall(r"\w+", texts[doc_id][line_no])
            for doc_id, line_no in (left, right)
        ]
        return 5 * edit_distance(*words) <= max(map(len, words))

    roots = find_component_roots(
        nodes, [pair for pair in itertools.combinations(nodes, 2) if are_similar(*pair)]
    )
    assert len(set(roots.values())) < len(set(lines)) - 20
    actual = collect_by_id(remove_repeated_lines(docs_df))
    for doc_id, text in enumerate(texts):
        expected = [
            line
            for line_no, line in enumerate(text)
            if roots[doc_id, line_no] == (doc_id, line_no)
        ]
        assert (actual[doc_id]["text"], actual[doc_id]["n_lines_removed"]) == (
            "\n".join(expected),
            len(text) - len(expected),
        )


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    lines_df = make_df(
        spark,
        "node long, codes array<long>",
        [(size, [*range(size), 0]) for size in (1, 2, 7, 300)],
    )
    word_hashes = transform(
        array_distinct("codes"), lambda code: xxhash64(code, lit(1))
    )
    for simhash, hashes in (
        lines_df.join(plain_simhashes(lines_df), "node")
        .select("simhash.bits_1", word_hashes)
        .collect()
    ):
        majority = [
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            for bit in range(64)
        ]
        assert [bool(simhash >> bit & 1) for bit in range(64)] == majority


def test_recall_against_edit_similarity_baseline(spark):
    rng, texts = random.Random(4), []
    for pair_id in range(900):
        words = generate_text(rng, 5 * rng.randint(3, 30)).split()
        n_edits = (3, len(words) // 10, len(words) // 5)[pair_id % 3]
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        texts += [
            " ".join(words),
            " ".join(
                generate_text(rng, 1) if i in edit_positions else word
                for i, word in enumerate(words)
            ),
        ]
    duplicate_ids = values(
        find_repeated_lines(create_documents_df(spark, texts)), "doc_id"
    )
    recall_3_edits, recall_10_pct, recall_20_pct = (
        sum(doc_id % 6 == offset for doc_id in duplicate_ids) / 300
        for offset in (1, 3, 5)
    )
    assert (
        all(doc_id % 2 for doc_id in duplicate_ids)
        and recall_3_edits == 1
        and recall_10_pct >= 0.98
        and recall_20_pct >= 0.93
    )


def test_detects_duplicates_with_repetitive_text_or_no_shared_long_words(spark):
    rng = random.Random(6)
    prefixes = ["ha ho " * 150, " ".join(map(str, range(100)))]
    lines = [
        f"{prefix} {generate_text(rng, 12)}" for prefix in prefixes for _ in range(4)
    ]
    assert values(find_repeated_lines(create_documents_df(spark, lines)), "doc_id") == [
        1,
        2,
        3,
        5,
        6,
        7,
    ]


def test_large_clusters_and_templates_avoid_quadratic_comparisons(
    split_spark, monkeypatch
):
    rng = random.Random(5)
    pair_counts = []
    original_pairs_across_groups = linking.pairs_across_groups
    passage = generate_text(rng, 40)
    names = generate_text(rng, 2000).split()
    templated = [f"{passage} {' '.join(rng.sample(names, 16))}" for _ in range(400)]
    clustered = [
        apply_random_edits(rng, line, 2) for line in templated[:2] for _ in range(300)
    ]
    lines = [
        *templated,
        *clustered,
        *(apply_random_edits(rng, line, 1) for line in templated[2:50]),
    ]

    def spy_pairs_across_groups(*args):
        pairs_df = original_pairs_across_groups(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(linking, "pairs_across_groups", spy_pairs_across_groups)
    assert values(
        find_repeated_lines(create_documents_df(split_spark, lines)), "doc_id"
    ) == list(range(400, len(lines)))
    assert sum(pair_counts) < 2 * len(lines)


def test_length_filter_prunes_candidates_before_rehashing(spark, monkeypatch):
    # Synthetic lines that share all their long words, and therefore their blocking keys.
    row_counts = []
    prefix = "basketball tournament semifinal overtime scoreboard substitution"
    lines = [f"{prefix} {'a b ' * size}" for size in (0, 2, 6)] + [f"{prefix} a b a c"]

    def spy_plain_simhashes(encoded_df):
        row_counts.append(encoded_df.count())
        return plain_simhashes(encoded_df)

    monkeypatch.setattr("courtside.llm.lines.plain_simhashes", spy_plain_simhashes)
    assert values(find_repeated_lines(create_documents_df(spark, lines)), "doc_id") == [
        3
    ]
    assert row_counts == [2]


def find_similar_pairs(spark, pairs):
    pairs_df = make_df(
        spark,
        "pair int, one array<long>, other array<long>",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    return values(
        pairs_df.filter(
            _SimilarityCriteria(Fraction(1, 5), 3).links(col("one"), col("other"))
        ),
        "pair",
    )


def test_single_insertion_in_long_line_avoids_quadratic_time(spark):
    codes = [word << 40 for word in range(80_000)]
    start = time.monotonic()
    assert find_similar_pairs(spark, [(codes, [*codes[:100], 1, *codes[100:]])]) == [0]
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("n_spare_points", [1 << 18, 1])
def test_distinguishes_word_codes_with_colliding_prefixes(
    spark, monkeypatch, n_spare_points
):
    monkeypatch.setattr("courtside.llm.lines._N_SPARE_POINTS", n_spare_points)
    rng, pairs = random.Random(7), []
    vocabulary = [
        high << 43 | low for high in (0, 1, (6 << 17) - 1) for low in range(4)
    ]
    for _ in range(400):
        original = rng.choices(vocabulary, k=rng.randint(5, 40))
        edited = list(original)
        for _ in range(rng.randint(1, len(original) // 2)):
            position = rng.randrange(len(edited) + 1)
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        pairs.append((original, edited))
    expected = [
        i
        for i, pair in enumerate(pairs)
        if 5 * edit_distance(*pair) <= max(map(len, pair))
    ]
    assert 50 < len(expected) < 350 and find_similar_pairs(spark, pairs) == expected


def test_tokenizer_splits_on_anything_but_letters_marks_and_digits(spark):
    # Synthetic lines with unusual whitespace and symbols.
    equivalent = [
        "öl 𠀀x e\u0301 42",
        "  ÖL , 𠀀X\t-e\u0301\u00a042 ! ",
        "öl😀𠀀x_e\u0301   42",
    ]
    distinct = ["öl𠀀x e\u0301 42", "öl x e\u0301 42", "öl 𠀀x e 42"]
    assert values(
        find_repeated_lines(create_documents_df(spark, [*equivalent, *distinct])),
        "doc_id",
    ) == [1, 2]


def test_handles_normalised_duplicates_edge_cases_and_long_lines(spark):
    rng = random.Random(2)
    long_line = generate_text(rng, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Accept all cookies!\n\n---\nfirst story\nFirst story.",
        "second story\r\n  ACCEPT all, cookies\r\n\n---\n",
        "one",
        long_line,
        f"{apply_random_edits(rng, long_line, 1)}\nthe end",
        "\n".join(["again"] * 20_000),
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, texts))
    actual = [
        (row["text"], row["n_lines"], row["n_lines_removed"])
        for _, row in sorted(collect_by_id(result_df).items())
    ]
    assert actual == [
        *[
            (text, 0 if text is None else text.count("\n") + 1, 0)
            for text in EDGE_CASE_TEXTS
        ],
        ("Accept all cookies!\n\n---\nfirst story", 5, 1),
        ("second story\r\n\n---\n", 5, 1),
        ("", 1, 1),
        (long_line, 1, 0),
        ("the end", 2, 1),
        ("again", 20_000, 19_999),
    ]
    assert not uses_python_udf(result_df)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "menu\nmine"),
        (1, "menu\nmine"),
        (2, "yours\nmenu"),
        (2, "yours\nmenu"),
        (2, None),
        (None, "menu"),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, line_no string, n_lines string",
        [(*row, "x", "y") for row in rows],
    )
    actual = (
        remove_repeated_lines(docs_df)
        .orderBy("doc_id", "text")
        .select("text", "n_lines", "line_no")
        .collect()
    )
    expected = [("menu", 1), *[("menu\nmine", 2)] * 2, (None, 0), *[("yours", 2)] * 2]
    assert [tuple(row) for row in actual] == [(*row, "x") for row in expected]


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
