import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from courtside.llm import mixing
from courtside.llm.queries import build_standard_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    uses_python_udf,
    words_of,
)
from tests.rows import make_df, values

DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        capped |= newly_capped


def test_standard_mix_meets_source_targets(spark):
    rng = random.Random(1)
    sources = ["", "B", "a", "a10", "a2", "hollow", "é", None]
    rows = [
        (generate_text(rng, rng.randint(1, 80)), source)
        for source in rng.choices(sources, [1, 3, 40, 9, 5, 0, 2, 6], k=300)
    ]
    rows += [
        (None, "hollow"),
        (generate_text(rng, 30_000), "a"),
        *[(text, "B") for text in EDGE_CASE_TEXTS],
    ]
    rows_with_ids = [(doc_id, *row, "x") for doc_id, row in enumerate(rows)]
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, size string",
        [*rows_with_ids, *rows_with_ids[:9], (None, "no id", "a", "x")],
    )
    report_df = mixing.build_mix_report(*build_standard_mix(docs_df))
    actual = collect_by_id(report_df)

    sizes = {
        name: sum(len(words_of(text)) for text, source in rows if source == name)
        for name in sources
    }
    targets = compute_redistributed_targets(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    sampled_word_counts = Counter()
    assert len(actual) == len(rows) and not uses_python_udf(report_df)
    for doc_id, (text, source) in enumerate(rows):
        row = actual[doc_id]
        assert (row["size"], row["source_size"]) == (len(words_of(text)), sizes[source])
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_word_counts[source] += row["taken"]
    assert all(
        abs(sampled_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_schedule_is_balanced_complete_and_deterministic(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 50).replace(" ", "\n ", 3), "abc"[doc_id % 3])
        for doc_id in range(240)
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    target_rows = [
        ("a", 4000, 7000.0),
        ("b", 4000, 2000.0),
        ("c", 4000, 995.0),
        ("absent", 0, 0.0),
    ]
    targets_df = make_df(
        spark, "source string, source_size long, target double", target_rows
    )
    schedule_df = mixing.build_mix_schedule(
        mixing.compute_document_sizes(docs_df), targets_df, block_words=10
    )
    chunks = (
        mixing.extract_scheduled_texts(docs_df, schedule_df)
        .orderBy("slot", "offset")
        .collect()
    )

    words_per_slot = Counter()
    source_by_slot = {}
    usage_counts = Counter()
    for chunk in chunks:
        assert (
            words_of(chunk.text)
            == words_of(rows[chunk.doc_id][1])[chunk.first_word :][: chunk.n_words]
        )
        assert (
            chunk.text in rows[chunk.doc_id][1]
            and chunk.offset == words_per_slot[chunk.slot]
        )
        assert source_by_slot.setdefault(chunk.slot, chunk.source) == chunk.source
        words_per_slot[chunk.slot] += chunk.n_words
        usage_counts.update(
            (chunk.doc_id, chunk.epoch, chunk.first_word + i)
            for i in range(chunk.n_words)
        )
    assert Counter(words_per_slot.values()) == {10: 999, 5: 1} and set(
        usage_counts.values()
    ) == {1}

    blocks_per_source = Counter()
    for n_blocks, source in enumerate(source_by_slot.values(), 1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - share * n_blocks) < 4
            for name, share in zip("abc", (0.7, 0.2, 0.1))
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    sizes_df = mixing.compute_document_sizes(
        make_df(other_session, DOCS_SCHEMA, rows[::-1])
    )
    rerun_df = mixing.build_mix_schedule(
        sizes_df,
        make_df(
            other_session, "source string, source_size long, target double", target_rows
        ),
        10,
    )
    assert sorted(map(tuple, rerun_df.collect())) == [
        tuple(chunk)[:-1] for chunk in chunks
    ]


def test_schedule_matches_word_by_word_reference(spark):
    rng = random.Random(3)
    quotas = {"a": 230, "b": 41, "c": 77}
    sizes = [(doc_id, "abc"[doc_id % 3], rng.randint(0, 30)) for doc_id in range(30)]
    sizes_df = make_df(spark, "doc_id long, source string, size long", sizes)
    sort_keys = [
        dict(values(sizes_df, "doc_id", xxhash64("doc_id", lit(epoch), lit(0))))
        for epoch in (0, 1)
    ]
    blocks = {}
    for name, quota in quotas.items():
        source_docs = [
            (doc_id, size) for doc_id, source, size in sizes if source == name
        ]
        words = sorted(
            (epoch, sort_keys[epoch][doc], doc, n)
            for epoch in (0, 1)
            for doc, size in source_docs
            for n in range(size)
        )
        blocks[name] = [
            words[:quota][start : start + 8] for start in range(0, quota, 8)
        ]
    block_sources = [name for name in blocks for _ in blocks[name]]
    expected = []
    for slot in range(64):
        if (bit_reversed_slot := int(f"{slot:06b}"[::-1], 2)) < len(block_sources):
            block = blocks[block_sources[bit_reversed_slot]].pop(0)
            expected += [
                (slot, offset, doc_id, epoch, n)
                for offset, (epoch, _, doc_id, n) in enumerate(block)
            ]

    targets_df = make_df(spark, "source string, target double", list(quotas.items()))
    chunks = mixing.build_mix_schedule(
        sizes_df,
        mixing.compute_source_sizes(sizes_df).join(targets_df, "source"),
        block_words=8,
    ).collect()
    actual = [
        (c.slot, c.offset + n, c.doc_id, c.epoch, c.first_word + n)
        for c in chunks
        for n in range(c.n_words)
    ]
    assert sorted(actual) == expected


def test_targets_are_capped_and_zero_for_null_or_negative_weights(spark):
    rows = [("a", 10, None), ("b", 10, -1.0), ("c", 10, 3.0), ("d", 5, 3.0)]
    targets_df = mixing.compute_source_targets(
        make_df(spark, "source string, source_size long, weight double", rows),
        budget_share=9,
    )
    assert {row.source: row.target for row in targets_df.collect()} == {
        "a": 0,
        "b": 0,
        "c": 20,
        "d": 10,
    }


def test_empty_table(spark):
    assert (
        mixing.build_mix_report(
            *build_standard_mix(make_df(spark, DOCS_SCHEMA, []))
        ).collect()
        == []
    )
