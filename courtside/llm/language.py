"""Language identification with a convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a fixed-length window, each filter keeps its
strongest response, and a softmax turns those into language probabilities. The network is trained in
NumPy on a bounded sample; tasks apply it to all windows of every text, a batch at a time. A softmax
is sure of itself in languages that it never saw, so a text's novelty is measured beside it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from courtside.llm.frames import with_struct_fields
from courtside.llm.novelty import KnownRuns
from courtside.llm.words import padded_bytes, iter_batch_slices, expand_run_lengths
from courtside.scaling.sizes import broadcast_if_small
from courtside.storage import scratch

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_BATCH_WINDOWS = 96

# Tables of probabilities hold about this many numbers at most, however many languages there are.
_MAX_PROBABILITIES = 1 << 22


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with A-Z in lower case, and each text's start and length. A window of spaces follows each text."""
    data, bounds = padded_bytes(pc.ascii_lower(texts), _WINDOW_BYTES)
    return data, bounds[:-1], np.diff(bounds) - _WINDOW_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """The network. All filters are columns of one ``kernel``; ``taps`` zeroes the tail of the narrow ones."""

    languages: tuple[str, ...]
    taps: np.ndarray
    weights: dict[str, np.ndarray]
    known_runs: KnownRuns | None = None

    @classmethod
    def untrained(
        cls,
        languages: Sequence[str],
        widths: Sequence[int],
        n_filters: int,
        depth: int,
        random: np.random.Generator,
    ) -> "LanguageModel":
        """``n_filters`` random filters of each width, over ``depth`` numbers per byte."""
        taps = (
            np.arange(max(widths) * depth)[:, None]
            < np.repeat(widths, n_filters) * depth
        )
        weights = {
            "embedding": random.normal(size=(256, depth)),
            "kernel": random.normal(size=taps.shape) * taps / np.sqrt(taps.sum(axis=0)),
            "kernel_bias": np.zeros(taps.shape[1]),
            "output": random.normal(size=(taps.shape[1], len(languages)))
            / taps.shape[1],
            "output_bias": np.zeros(len(languages)),
        }
        return cls(
            tuple(languages),
            taps,
            {name: value.astype(np.float32) for name, value in weights.items()},
        )

    @property
    def widest(self) -> int:
        return len(self.taps) // self.weights["embedding"].shape[1]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By position and window: the bytes under the filters, and each filter's response."""
        under = sliding_window_view(windows.T.astype(np.intp), self.widest, axis=0)
        patches = (
            self.weights["embedding"].take(under, axis=0).reshape(-1, len(self.taps))
        )
        return under, (patches @ self.weights["kernel"]).reshape(*under.shape[:2], -1)

    def _classify(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(responses.max(axis=0) + self.weights["kernel_bias"], 0)
        return pooled, _softmax(
            pooled @ self.weights["output"] + self.weights["output_bias"]
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """For rows of bytes, the probability of each language."""
        return self._classify(self._convolve(windows)[1])[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy. It flows back only through each filter's best position."""
        under, responses = self._convolve(windows)
        pooled, errors = self._classify(responses)
        errors[np.arange(len(labels)), labels] -= 1
        errors /= len(labels)
        to_pooled = (errors @ self.weights["output"].T) * (pooled > 0)
        best_bytes = under[responses.argmax(axis=0), np.arange(len(labels))[:, None]]
        best_patches = self.weights["embedding"][best_bytes].reshape(*pooled.shape, -1)
        to_bytes = (to_pooled[:, :, None] * self.weights["kernel"].T).reshape(
            best_bytes.size, -1
        )
        return {
            "embedding": np.stack(
                [np.bincount(best_bytes.ravel(), column, 256) for column in to_bytes.T],
                axis=1,
            ),
            "kernel": np.einsum("wf,wft->tf", to_pooled, best_patches) * self.taps,
            "kernel_bias": to_pooled.sum(axis=0),
            "output": pooled.T @ errors,
            "output_bias": errors.sum(axis=0),
        }

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """The mean over each text's windows, weighted by their bytes. Windows overlap, so no byte run is missed."""
        data, starts, lengths = _to_lowercase_bytes(texts)
        stride = _WINDOW_BYTES - self.widest + 1
        n_languages = len(self.languages)
        all_texts, places = expand_run_lengths(np.maximum(-(-lengths // stride), 1))
        totals = np.zeros((len(texts), n_languages))
        step = _MAX_PROBABILITIES // n_languages + 1
        for first in range(0, len(places), step):
            text = all_texts[first : first + step]
            offset = stride * places[first : first + step]
            windows = sliding_window_view(data, _WINDOW_BYTES)[starts[text] + offset]
            batches = np.split(
                windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS)
            )
            n_bytes = np.clip(lengths[text] - offset, 1, stride)
            weighted = (
                np.concatenate([self.window_probabilities(batch) for batch in batches])
                * n_bytes[:, None]
            )
            totals[text[0] : text[-1] + 1] += np.add.reduceat(
                weighted, np.flatnonzero(np.diff(text, prepend=-1))
            )
        return totals / totals.sum(axis=1, keepdims=True)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_windows(texts: DataFrame, n_parts: int) -> DataFrame:
    """Cut each text into equal parts, and put in its place a ``window`` from a random start in each ``part``."""
    n_starts = greatest(length("text") - _WINDOW_BYTES, lit(0)) + 1
    # Finding a character walks the text from its start, while finding a chunk does not.
    chunks = regexp_extract_all(
        make_valid_utf8("text"), lit(f"(?s).{{1,{_WINDOW_BYTES}}}"), 0
    )

    def window(part: Column) -> Column:
        jitter = pmod(xxhash64("draw", part), col("n_starts"))
        start = floor((part.cast("long") * col("n_starts") + jitter) / n_parts)
        around = array_join(
            F.slice("chunks", floor(start / _WINDOW_BYTES).cast("int") + 1, 2), ""
        )
        return substring(around, (start % _WINDOW_BYTES).cast("int") + 1, _WINDOW_BYTES)

    cut = texts.select(
        "draw",
        "lang",
        inline(array(struct(n_starts.alias("n_starts"), chunks.alias("chunks")))),
    )
    windows = transform(sequence(lit(0), lit(n_parts - 1)), window)
    return cut.select("draw", "lang", posexplode(windows).alias("part", "window"))


def _sample_training_data(
    labelled: DataFrame, max_rows: int, n_windows: int
) -> pa.Table:
    """Windows from all over at most ``max_rows`` texts, chosen by hash and about equally many per language."""
    usable = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    with scratch(labelled.sparkSession) as keep:
        counts = keep(usable.groupBy("lang").count())
        rate = max_rows / max(counts.count(), 1) / col("count")
        draw = (
            shiftrightunsigned(xxhash64("text", "lang"), 11) / 2**53 / rate
        ).alias("draw")
        # Twice the rate makes up for copies, which count once.
        drawn = usable.join(broadcast_if_small(counts), "lang").select(
            draw, "lang", "text"
        )
        drawn = keep(drawn.filter(col("draw") < 2).distinct())
        n_texts, last = (
            drawn.select("draw")
            .orderBy("draw")
            .limit(max_rows)
            .agg(count("*"), F.max("draw"))
            .first()
        )
        windows = _sample_windows(
            drawn.filter(col("draw") <= last), n_windows // max(n_texts, 1) + 1
        ).toArrow()
    return windows.sort_by(
        [(name, "ascending") for name in windows.column_names]
    ).combine_chunks()


def _train_with_adam(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    random: np.random.Generator,
) -> None:
    """Adam with a falling rate, on random windows. Some are cut short, as the ends of texts are."""
    data, starts, lengths = _to_lowercase_bytes(texts)
    mean, square = (
        {name: np.zeros_like(value) for name, value in model.weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = random.integers(len(labels), size=_BATCH_WINDOWS)
        offsets = random.integers(np.maximum(lengths[rows] - _WINDOW_BYTES, 0) + 1)
        windows = sliding_window_view(data, _WINDOW_BYTES)[starts[rows] + offsets]
        windows[
            np.arange(_WINDOW_BYTES)
            >= random.integers(4, 2 * _WINDOW_BYTES, size=(len(rows), 1))
        ] = ord(" ")
        rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(windows, labels[rows]).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.001 * (gradient**2 - square[name])
            model.weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)


def train_language_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    widths: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    depth: int = 8,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Fit the network to ``text`` and ``lang`` of a sample of at most ``max_rows`` rows.

    Windows come from the whole of each sampled text, and ``lang`` may have any number of values.
    Rows without a language or a letter teach nothing, and repeated rows count once. With no usable row
    the model knows no language. The defaults suit a handful of languages; many need more filters and steps.
    """
    sample = _sample_training_data(labelled, max_rows, steps * _BATCH_WINDOWS)
    random = np.random.default_rng(seed)
    model = LanguageModel.untrained(
        sorted(set(sample["lang"].to_pylist())), widths, n_filters, depth, random
    )
    if not model.languages:
        return model
    windows = sample["window"].chunk(0)
    labels = pc.index_in(sample["lang"], pa.array(model.languages)).to_numpy()
    if len(model.languages) > 1:
        _train_with_adam(model, windows, labels, steps, random)
    return replace(
        model, known_runs=KnownRuns.of(windows, sample["draw"].to_numpy(), labels)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of the whole ``text``, its probability ``score``, and ``novelty``.

    Novelty is near 0 for a text in learned languages and rises towards 1 for one in others.
    Only ``text`` is read, at any length, and nothing is shuffled. A tie goes to the first language in code-point
    order. A text that is null or has no letter is ``und`` with both figures 0, as are all if no language is known.
    """
    fields = ["lang_pred", "score", "novelty"]
    undetermined = struct(
        *[
            lit(value).alias(name)
            for name, value in zip(fields, (UNDETERMINED, 0.0, 0.0))
        ]
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined, fields)
    max_texts = _MAX_PROBABILITIES // len(model.languages) + 1

    def predicted(texts: pa.Array) -> pa.Array:
        shares = model.text_probabilities(texts)
        likeliest = shares.argmax(axis=1)
        figures = shares.max(axis=1), model.known_runs.novelty(texts, likeliest)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(likeliest), *figures], fields
        )

    @arrow_udf("lang_pred string, score double, novelty double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = (
            texts[first : first + max_texts]
            for first in range(0, len(texts) or 1, max_texts)
        )
        return pa.concat_arrays(
            [
                predicted(batch[rows])
                for batch in batches
                for rows in iter_batch_slices(batch)
            ]
        )

    return with_struct_fields(
        docs, when(_has_letter(), predict("text")).otherwise(undetermined), fields
    )
