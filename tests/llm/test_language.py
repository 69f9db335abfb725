import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import FOREIGN_TEXTS, collect_by_id, create_documents_df
from tests.rows import make_df

# Synthetic languages. The first two have identical letter frequencies, so only wider convolution filters distinguish them.
SYLLABLES = {
    "ab": ["tak", "mir", "sol"],
    "ba": ["kat", "rim", "los"],
    "gr": ["λο", "γος", "πα"],
}


def make_sentence(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, seed, n_rows):
    rng = random.Random(seed)
    rows = [
        (make_sentence(rng, lang, rng.randint(3, 60)), lang)
        for lang in rng.choices([*SYLLABLES], [8, 2, 1], k=n_rows)
    ]
    return make_df(
        spark,
        "text string, lang string",
        [*rows, *rows[:5], (None, "xx"), ("123", "yy"), ("unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, 1, 400), max_rows=90, steps=120)


def test_classifies_held_out_texts(spark, model):
    assert model.languages == ("ab", "ba", "gr")
    predictions = (
        identify_language(make_labelled_df(spark, 2, 300), model)
        .filter("lang in ('ab', 'ba', 'gr')")
        .collect()
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained = train_language_model(
        make_labelled_df(spark, 1, 400).repartition(5), max_rows=90, steps=120
    )
    assert np.array_equal(retrained.weights["kernel"], model.weights["kernel"])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = LanguageModel.untrained(["x", "y", "z"], (1, 3), 4, 3, rng)
    model = LanguageModel(
        initial.languages,
        initial.taps,
        {name: value.astype(float) for name, value in initial.weights.items()},
    )
    windows = rng.integers(256, size=(5, 64), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(model.window_probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in model.gradients(windows, labels).items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (model.taps if name == "kernel" else 1)
        )
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_probabilities_match_loop_based_reference(model):
    weights = model.weights
    embedding_dim = model.weights["embedding"].shape[1]

    def compute_window_probs(window):
        pooled = []
        for kernel, taps, bias in zip(
            weights["kernel"].T, model.taps.T, weights["kernel_bias"]
        ):
            width = taps.sum() // embedding_dim
            ngrams = (list(window[i : i + width]) for i in range(61))
            pooled.append(
                max(
                    0,
                    bias
                    + max(
                        weights["embedding"][ngram].ravel() @ kernel[taps]
                        for ngram in ngrams
                    ),
                )
            )
        exp_logits = np.exp(
            np.array(pooled, float) @ weights["output"] + weights["output_bias"]
        )
        return exp_logits / exp_logits.sum()

    def compute_text_probs(text):
        data = text.encode().lower()
        starts = range(0, len(data), 61)
        window_probs = [
            compute_window_probs(data[start : start + 64].ljust(64)) for start in starts
        ]
        return np.average(
            window_probs,
            axis=0,
            weights=[len(data[start : start + 61]) for start in starts],
        )

    rng = random.Random(4)
    texts = [
        "K",
        "x" * 61,
        make_sentence(rng, "ab", 9).upper() + make_sentence(rng, "gr", 20),
    ]
    assert model.text_probabilities(pa.array(texts)) == pytest.approx(
        np.array([*map(compute_text_probs, texts)]), abs=1e-4
    )


def test_training_samples_from_entire_text(spark):
    rng = random.Random(5)
    prefix = make_sentence(rng, "gr", 500)
    rows = [
        (f"{prefix} {make_sentence(rng, lang, 100)}", lang) for lang in ("ab", "ba")
    ]
    model = train_language_model(
        make_df(spark, "text string, lang string", rows), steps=120
    )
    predictions = (
        identify_language(make_labelled_df(spark, 2, 50), model)
        .filter("lang in ('ab', 'ba')")
        .collect()
    )
    assert all(row.lang_pred == row.lang for row in predictions)


def test_supports_thousands_of_languages(spark):
    df = make_df(
        spark, "text string, lang string", [(f"text {i}", f"l{i}") for i in range(2100)]
    )
    model = train_language_model(df, steps=2)
    assert (
        len(model.languages)
        == len(identify_language(df, model).filter("score > 0").collect())
        == 2100
    )


def test_novelty_is_high_for_unseen_languages_and_low_for_held_out_texts(spark, model):
    assert (
        min(
            row.novelty
            for row in identify_language(
                create_documents_df(spark, FOREIGN_TEXTS), model
            ).collect()
        )
        > 0.5
    )
    assert (
        identify_language(make_labelled_df(spark, 2, 300), model)
        .filter("lang IS NOT NULL AND novelty > 0.1")
        .isEmpty()
    )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(
        model, weights={name: 0 * value for name, value in model.weights.items()}
    )
    assert (
        identify_language(create_documents_df(spark, ["λογος"]), zero_weight_model)
        .first()
        .lang_pred
        == "ab"
    )


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(3)
    text = f"{make_sentence(rng, 'ab', 60_000)} {make_sentence(rng, 'ba', 180_000)}"
    row = identify_language(create_documents_df(spark, [text]), model).first()
    assert (row.lang_pred, row.score) == ("ba", pytest.approx(0.75, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_language(
            create_documents_df(
                spark, [None, "", " \n", "12 !? 😀", "λ", "TAKMIR SOL"]
            ),
            model,
        )
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(6)] == ["und"] * 4 + [
        "gr",
        "ab",
    ]
    assert [predictions[doc_id]["score"] for doc_id in range(4)] == [0] * 4


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    docs_df = make_df(
        spark,
        "doc_id long, text string, score string, _working string",
        [(None, "takmir sol", "x", "y")] * 2,
    )
    assert [
        (row.lang_pred, row["_working"])
        for row in identify_language(docs_df, model).collect()
    ] == [("ab", "y")] * 2


def test_empty_tables(spark, model):
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_df(spark, "text string, lang string", []))
    assert (
        identify_language(create_documents_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
