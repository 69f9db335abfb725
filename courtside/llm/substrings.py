"""Exact substring deduplication using seed-and-extend matching.

1. Winnowing selects the n-gram with the minimum hash in every window of ``min_words`` words as its
   anchor. Identical windows have the same anchor at the same offset, so every repeat contains one.
2. Each later occurrence of an anchor (a seed) is joined to the first occurrence only. The match is
   extended word by word in both directions, within the windows that selected the seed.
3. Windows that the extension did not cover may still duplicate each other, so they are compared by hash.
4. Overlapping or adjacent matches with the same source and shift are chained into maximal repeats.

Words are compared by 64-bit hashes. Cost scales with the number of occurrences of a passage, not the number of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from courtside.llm.frames import select_texts_with_id, join_decisions, workspace
from courtside.llm.words import (
    Words,
    counts_to_offsets,
    ngram_hashes,
    iter_batch_slices,
)
from courtside.scaling.salting import find_duplicate_groups
from courtside.storage import Materializer, materialize

# Anchors with more seeds than this are salted into slices, which spreads the skewed join key across tasks.
_SEEDS_PER_SLICE = 256

_SEED_SCHEMA = "doc_id long, anchor long, position int, is_first boolean, n_slices int, flanks binary"
_EXTENSION_SCHEMA = (
    "left int, length int, uncovered array<struct<left: int, digest: long>>"
)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class _Anchors:
    """A batch's anchors as parallel arrays: text index, start word, hash, and first and last selecting window."""

    text: np.ndarray
    word: np.ndarray
    hash: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


@dataclass(frozen=True)
class _Winnower:
    """Executor-side winnowing and seed extension, for windows of ``min_words`` and anchors of ``anchor_words``."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words in a window on either side of its anchor."""
        return self.min_words - self.anchor_words

    def _winnow(self, words: Words, word_hashes: np.ndarray) -> _Anchors:
        ngrams = ngram_hashes(word_hashes, self.anchor_words)
        # Pack the position into the low 32 bits so the sliding minimum also gives the argmin, leftmost on ties.
        minima = (ngrams & ~_LOW_32_BITS_MASK) | np.arange(len(ngrams), dtype=np.uint64)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        text_idx, windows = words.runs(self.min_words)
        argmin = (minima[windows] & _LOW_32_BITS_MASK).astype(np.int64)
        first = np.flatnonzero(np.diff(argmin, prepend=-1))
        last = np.flatnonzero(np.diff(argmin, append=-1))
        return _Anchors(
            text_idx[first],
            argmin[first],
            ngrams[argmin[first]].view(np.int64),
            windows[first],
            windows[last],
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                words = Words.of(batch["text"][rows])
                anchors = self._winnow(words, words.hashes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(anchors.text),
                        "anchor": anchors.hash,
                    }
                )

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                yield self._seeds_of(batch[rows])

    def _seeds_of(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return occurrences of shared anchors with their flanking word hashes; 0 marks words outside their windows."""
        words = Words.of(batch["text"])
        word_hashes = words.hashes()
        anchors = self._winnow(words, word_hashes)
        shared = batch["shared"].flatten()
        shared_idx = pc.index_in(anchors.hash, shared.field("anchor"))
        seed_idx = np.flatnonzero(shared_idx.is_valid())
        shared = shared.take(shared_idx.drop_null())
        text_idx = anchors.text[seed_idx]
        word_idx = anchors.word[seed_idx]
        doc_ids = batch["doc_id"].to_numpy()[text_idx]

        first_doc_idx = np.flatnonzero(
            doc_ids == shared.field("first_doc_id").to_numpy()
        )
        is_first = np.zeros(len(seed_idx), bool)
        is_first[
            first_doc_idx[
                np.unique(anchors.hash[seed_idx[first_doc_idx]], return_index=True)[1]
            ]
        ] = True

        flank_idx = (
            word_idx[:, None]
            + np.r_[-self.reach : 0, self.anchor_words : self.min_words]
        )
        start = anchors.first_window[seed_idx, None]
        end = anchors.last_window[seed_idx, None] + self.min_words
        in_bounds = (flank_idx >= start) & (flank_idx < end)
        flanks = (word_hashes.take(flank_idx, mode="clip") | np.uint64(1)) * in_bounds
        packed = pa.Array.from_buffers(
            pa.binary(16 * self.reach),
            len(seed_idx),
            [None, pa.py_buffer(flanks.tobytes())],
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "anchor": anchors.hash[seed_idx],
                "position": (word_idx - words.bounds[text_idx]).astype(np.int32),
                "is_first": is_first,
                "n_slices": shared.field("n_slices"),
                "flanks": packed.cast(pa.binary()),
            }
        )

    def _unpack(self, flanks: pa.Array) -> np.ndarray:
        bytes_per_row = 16 * self.reach
        buffer = b"".join(pc.fill_null(flanks, bytes(bytes_per_row)).to_pylist())
        return np.frombuffer(buffer, np.uint64).reshape(len(flanks), 2 * self.reach)

    def extend(self, flanks: pa.Array, first_flanks: pa.Array) -> pa.Array:
        """Return each match's left extension and total length, and the seed's windows that it does not cover."""
        flank_hashes = self._unpack(flanks)
        in_bounds = flank_hashes != 0
        is_match = in_bounds & (flank_hashes == self._unpack(first_flanks))
        left = np.logical_and.accumulate(is_match[:, self.reach - 1 :: -1], axis=1).sum(
            axis=1, dtype=np.int32
        )
        right = np.logical_and.accumulate(is_match[:, self.reach :], axis=1).sum(
            axis=1, dtype=np.int32
        )

        # Window w contains the anchor, (reach - w) words to its left and w words to its right.
        windows = np.arange(self.reach + 1)

        def get_window_mask(n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
            return (self.reach - windows <= n_left[:, None]) & (
                windows <= n_right[:, None]
            )

        is_seed_window = get_window_mask(
            in_bounds[:, : self.reach].sum(axis=1),
            in_bounds[:, self.reach :].sum(axis=1),
        )
        is_uncovered = is_seed_window & ~get_window_mask(left, right)
        left_offsets = (self.reach - np.nonzero(is_uncovered)[1]).astype(np.int32)
        digests = (
            ngram_hashes(flank_hashes, self.reach)[is_uncovered].view(np.int64)
            ^ left_offsets
        )
        uncovered = pa.ListArray.from_arrays(
            counts_to_offsets(is_uncovered.sum(axis=1)).astype(np.int32),
            pa.StructArray.from_arrays([left_offsets, digests], ["left", "digest"]),
        )
        length = left + right + np.int32(self.anchor_words)
        return pa.StructArray.from_arrays(
            [left, length, uncovered], ["left", "length", "uncovered"]
        )


def _find_seeds(
    texts: DataFrame, winnower: _Winnower, materializer: Materializer
) -> DataFrame:
    """Return every occurrence of each anchor that occurs more than once."""
    anchors = materializer(
        texts.mapInArrow(winnower.anchors, "doc_id long, anchor long")
    )
    shared = find_duplicate_groups(
        anchors, ["anchor"], ["doc_id"], first_doc_id=F.min("doc_id")
    )
    entry = struct(
        "anchor",
        "first_doc_id",
        ceil(col("n_rows") / _SEEDS_PER_SLICE).cast("int").alias("n_slices"),
    )
    doc_anchors = materializer(
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_set(entry).alias("shared"))
    )
    deduplicated_texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return materializer(
        deduplicated_texts.join(doc_anchors, "doc_id").mapInArrow(
            winnower.seeds, _SEED_SCHEMA
        )
    )


def _extend_seeds(seeds: DataFrame, winnower: _Winnower) -> DataFrame:
    """Join each later seed to its anchor's first occurrence and extend the match."""
    first_seeds = seeds.filter("is_first").select(
        "anchor",
        explode(sequence(lit(0), col("n_slices") - 1)).alias("slice"),
        struct("doc_id", "position", "flanks").alias("first"),
    )
    later_seeds = seeds.filter(~col("is_first")).withColumn(
        "slice", pmod(F.hash("doc_id", "position"), col("n_slices"))
    )

    @arrow_udf(_EXTENSION_SCHEMA)
    def extend(flanks: pa.Array, first_flanks: pa.Array) -> pa.Array:
        return winnower.extend(flanks, first_flanks)

    return later_seeds.join(first_seeds, ["anchor", "slice"], "left").select(
        "doc_id",
        "anchor",
        "position",
        col("first.doc_id").alias("source_doc_id"),
        (col("first.position") - col("position")).alias("shift"),
        extend("flanks", "first.flanks").alias("match"),
    )


def _extract_matches(extended_seeds: DataFrame, min_words: int) -> DataFrame:
    """Return the word spans ``[start, end)`` that also occur at ``start + shift`` in ``source_doc_id``."""
    start = col("position") - col("match.left")
    seed_matches = extended_seeds.filter(col("match.length") >= min_words).select(
        "doc_id",
        start.alias("start"),
        (start + col("match.length")).alias("end"),
        "source_doc_id",
        "shift",
    )
    windows = extended_seeds.select(
        "doc_id", "anchor", "position", inline("match.uncovered")
    )
    windows = windows.select(
        "doc_id", "anchor", "digest", (col("position") - col("left")).alias("start")
    )
    location_cols = ["doc_id", "start"]
    window_matches = (
        find_duplicate_groups(
            windows,
            ["digest", "anchor"],
            location_cols,
            source=F.min(struct(*location_cols)),
        )
        .filter(struct(*location_cols) != col("source"))
        .select(
            *location_cols,
            col("start") + min_words,
            "source.doc_id",
            col("source.start") - col("start")
        )
    )
    return seed_matches.union(window_matches)


def _chain_matches(matches: DataFrame) -> DataFrame:
    alignment_cols = ["doc_id", "source_doc_id", "shift"]
    window_spec = Window.partitionBy(*alignment_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        matches.repartition("doc_id")
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn(
            "chain",
            count_if("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*alignment_cols, "chain")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
    )
    source_start = (col("start") + col("shift")).alias("source_start")
    return chains.select("doc_id", "start", "length", "source_doc_id", source_start)


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur under a lower id or earlier in the same text.

    Each row means that the ``length`` words at offset ``start`` of ``doc_id`` also occur at
    ``source_start`` of ``source_doc_id`` (zero-based word offsets). Together the rows cover exactly the windows
    that duplicate an earlier one. Repeats from different sources may overlap, and a repeat ends where its
    source changes to an even earlier one. Words are split on ASCII whitespace and compared without normalization.
    ``anchor_words`` affects only performance: shorter anchors are fewer, but produce more chance matches.
    """
    if not 0 < anchor_words < min_words:
        raise ValueError("anchor_words must be positive and less than min_words")
    winnower = _Winnower(min_words, anchor_words)
    with workspace(docs.sparkSession) as materializer:
        seeds = materializer(
            _extend_seeds(
                _find_seeds(select_texts_with_id(docs), winnower, materializer),
                winnower,
            )
        )
        return materialize(_chain_matches(_extract_matches(seeds, min_words)))


def _remove_repeats_from_text(words: Words, text_idx: int, repeats: list[dict]) -> dict:
    first_word = words.bounds[text_idx]
    n_words = words.bounds[text_idx + 1] - words.bounds[text_idx]

    def get_byte_offset(word_idx: int) -> int:
        return (
            words.starts[first_word + word_idx]
            if word_idx < n_words
            else words.text_ends[text_idx]
        )

    segments = []
    segment_start = words.text_starts[text_idx]
    prev_end = 0
    n_removed = 0
    for repeat in repeats:
        start = max(repeat["start"], prev_end)
        end = min(repeat["start"] + repeat["length"], n_words)
        if start < end:
            segments.append(words.data[segment_start : get_byte_offset(start)])
            segment_start = get_byte_offset(end)
            prev_end = end
            n_removed = n_removed + end - start
    segments.append(words.data[segment_start : words.text_ends[text_idx]])
    return {
        "text": b"".join(segments).decode(errors="replace"),
        "n_words": n_words,
        "n_removed": n_removed,
    }


def _remove_repeats_from_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    results = []
    for rows in iter_batch_slices(texts):
        words = Words.of(texts[rows])
        records = [
            _remove_repeats_from_text(words, i, spans or [])
            for i, spans in enumerate(repeats[rows].to_pylist())
        ]
        for i in np.flatnonzero(texts[rows].is_null()):
            records[i]["text"] = None
        results.append(pa.array(records, result_type))
    return pa.concat_arrays(results)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove the spans found by ``find_maximal_repeats`` from ``text``.

    Adds ``n_words`` (the original word count) and ``n_removed``. Each word is removed with its trailing
    whitespace; all other text is preserved. Null text stays null and counts as zero words. Texts shorter than
    a window and rows with a null id are unchanged. Rows that share an id are not deduplicated against each other:
    repeats are found in the lexicographically greatest text and removed from every row at the same word offsets.
    Very long texts are processed in full.
    """
    repeats = find_maximal_repeats(docs, min_words, anchor_words)
    doc_spans = repeats.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "length"))).alias("repeats")
    )
    remove_repeats_udf = arrow_udf(
        _remove_repeats_from_batch, "text string, n_words long, n_removed long"
    )

    def apply_decision(decision: Column) -> Column:
        return remove_repeats_udf("text", decision["repeats"])

    return join_decisions(
        docs, doc_spans, "doc_id", apply_decision, ["text", "n_words", "n_removed"]
    )
