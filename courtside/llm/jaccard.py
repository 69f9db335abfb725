"""Exact Jaccard self-join of word n-gram sets using vertical partitioning (Rong et al., 2017).

N-grams are globally ordered by their 64-bit hashes. Pivots partition the hash range into fragments,
which splits each document's set into segments. A pair's overlap is counted per fragment and then
summed, so no task needs both full sets.

Common phrases give almost any two texts some overlap. Three lossless filters prune such pairs:

1. Deduplication: documents with identical sets are represented by the one with the smallest id.
2. Segment filter: two sets that differ in d n-grams have an identical segment when split into more
   than d fragments. A document that shares no such segment has no matches.
3. Prefix filter: with n-grams ordered rarest first, the first one that two matching sets share is
   followed, in each set, by the rest of their overlap. A pair is a candidate only if it shares an
   n-gram with a long enough suffix to reach the threshold.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
)

from courtside.llm.frames import select_texts_with_id, workspace
from courtside.llm.linking import link_buckets, pairs_across_groups
from courtside.llm.words import (
    Words,
    counts_to_offsets,
    ngram_hashes,
    to_hash_list_array,
    iter_batch_slices,
)
from courtside.scaling.salting import (
    join_salted,
    add_salt,
    collect_salts,
    find_duplicate_groups,
)
from courtside.scaling.sizes import broadcast_if_small
from courtside.storage import Materializer, materialize

# Overlaps are counted in 2 ** _FRAGMENT_BITS fragments of equal width.
_FRAGMENT_BITS = 4


@dataclass(frozen=True)
class _JaccardMetric:
    """Jaccard similarity of ``n``-word shingles, with its threshold as an exact fraction."""

    n: int
    threshold: Fraction

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def is_enough(self, n_shingles: Column) -> Column:
        """Check whether an overlap of ``n_shingles`` could meet the threshold for a set of ``size`` shingles."""
        return self.is_reached(n_shingles, n_shingles, col("size"))

    def may_link(self, left: Column, right: Column) -> Column:
        return self.is_reached(
            least(left["onward"], right["onward"]), left["size"], right["size"]
        )

    def _sorted_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        ngrams = ngram_hashes(word_hashes, self.n)
        sets = []
        for start, end in zip(words.bounds, words.bounds[1:]):
            if end - start < self.n:
                sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
            else:
                sorted_ngrams = np.sort(ngrams[start : end - self.n + 1])
                sets.append(
                    sorted_ngrams[
                        np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
                    ]
                )
        return sets

    def _segment_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return segment hashes such that any matching set shares at least one of them.

        The larger set of a pair determines the number of fragments, a power of two. Both sets rank their
        segments by length, so the number of differing n-grams bounds the rank of their first identical one.
        Using a third more fragments than that keeps empty segments, which unrelated sets share, below the cutoff.
        """
        size, (numer, denom) = len(shingles), self.threshold.as_integer_ratio()
        if not size:
            return shingles
        max_diffs = (
            2 * max_size * (denom - numer) // (denom + numer)
            for max_size in (size, size * denom // numer)
        )
        min_bits, max_bits = (
            (4 * max_diff // 3).bit_length() for max_diff in max_diffs
        )
        sums = np.append(np.uint64(0), np.cumsum(shingles))
        high_bits = (shingles >> np.uint64(32)).view(np.int64)
        hashes = []
        for bits in range(min_bits, max_bits + 1):
            lengths = np.bincount(high_bits >> (32 - bits), minlength=1 << bits)
            longest = np.argsort(-lengths, kind="stable")[
                : size * (denom - numer) // numer + 1
            ]
            pivots = counts_to_offsets(lengths)
            hashes.append(
                sums[pivots[longest + 1]]
                - sums[pivots[longest]]
                + (longest + (1 << bits)).view(np.uint64)
            )
        return np.concatenate(hashes)

    def describe(
        self, batches: Iterator[pa.RecordBatch], whole_sets: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield each set's digest, size and hashes: shingle hashes if ``whole_sets``, otherwise segment hashes."""
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                sets = self._sorted_sets(batch["text"][rows])
                digests = [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "digest": pa.array(digests, pa.binary()),
                        "size": pa.array(map(len, sets), pa.int64()),
                        "hashes": to_hash_list_array(
                            sets
                            if whole_sets
                            else list(map(self._segment_hashes, sets))
                        ),
                    }
                )


def _describe_shingle_sets(
    texts: DataFrame, measure: _JaccardMetric, whole_sets: bool
) -> DataFrame:
    schema = "doc_id long, digest binary, size long, hashes array<long>"
    return texts.mapInArrow(partial(measure.describe, whole_sets=whole_sets), schema)


def _deduplicate_by_id(sets: DataFrame, *columns: str) -> DataFrame:
    return (
        sets.groupBy("doc_id")
        .agg(F.max(struct("digest", *columns)).alias("set"))
        .select("doc_id", "set.*")
    )


def _assign_equivalence_classes(signatures: DataFrame) -> DataFrame:
    """Assign each document a ``class_id``: the smallest id with the same set, or its own id if the set is empty."""
    docs = add_salt(_deduplicate_by_id(signatures, "size"), ["doc_id"])
    classes = (
        docs.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), collect_salts())
    )
    return join_salted(docs, classes, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("class_id", "doc_id").alias("class_id"),
    )


def _find_shared_shingles(
    docs: DataFrame, measure: _JaccardMetric, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return class membership and the shingles shared among class representatives that pass the segment filter."""
    texts = select_texts_with_id(docs)
    signatures = persist(_describe_shingle_sets(texts, measure, whole_sets=False))
    membership = materialize(_assign_equivalence_classes(signatures))
    duplicate_ids = membership.filter(col("doc_id") != col("class_id")).select("doc_id")
    representatives = signatures.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    segments = representatives.select("doc_id", explode("hashes").alias("segment"))
    candidate_ids = persist(
        find_duplicate_groups(segments, ["segment"], ["doc_id"])
        .select("doc_id")
        .distinct()
    )

    candidates = texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
    sets = persist(
        _deduplicate_by_id(
            _describe_shingle_sets(candidates, measure, whole_sets=True),
            "size",
            "hashes",
        )
    )
    shingles = sets.select("doc_id", "size", explode("hashes").alias("shingle"))
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n_rows"), "shingle")
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shared = find_duplicate_groups(shingles, ["shingle"], ["doc_id"]).withColumns(
        {
            "onward": row_number().over(frequency_window).cast("long"),
            "n_shared": count("*").over(doc_window),
        }
    )
    return membership, persist(
        _split_into_segments(shared.filter(measure.is_enough(col("n_shared"))), measure)
    )


def _split_into_segments(shingles: DataFrame, measure: _JaccardMetric) -> DataFrame:
    """Return one row per document and fragment, with its shingles (``segment``) and prefix shingles (``rare``)."""
    in_prefix = measure.is_enough(col("onward"))
    fragment = (
        shiftrightunsigned("shingle", 64 - _FRAGMENT_BITS).cast("int").alias("fragment")
    )
    return shingles.groupBy("doc_id", "size", fragment).agg(
        collect_list("shingle").alias("segment"),
        collect_list(when(in_prefix, struct("shingle", "onward"))).alias("rare"),
    )


def _assign_buckets(segments: DataFrame) -> DataFrame:
    """Bucket documents by prefix shingle, ranked by how early the shingle occurs relative to their set size."""
    return segments.select("doc_id", "size", inline("rare")).select(
        col("shingle").alias("bucket"),
        col("doc_id").alias("node"),
        (col("size") / col("onward")).alias("rank"),
        struct("size", "onward").alias("traits"),
    )


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, measure: _JaccardMetric
) -> DataFrame:
    """Sum per-fragment overlaps and return the pairs that meet the threshold, with their ``similarity``."""

    def select_segments_as(side: str) -> DataFrame:
        set_struct = struct("size", "segment").alias(f"{side}_set")
        return segments.select(col("doc_id").alias(side), "fragment", set_struct)

    pairs = add_salt(pairs, ["node"])
    hub_segments = select_segments_as("hub").join(
        pairs.groupBy("hub").agg(collect_salts()), "hub"
    )
    overlaps = (
        join_salted(
            pairs.join(select_segments_as("node"), "node"),
            hub_segments,
            ["hub", "fragment"],
        )
        .groupBy(
            "hub",
            "node",
            col("hub_set.size").alias("hub_size"),
            col("node_set.size").alias("node_size"),
        )
        .agg(
            F.sum(F.size(array_intersect("hub_set.segment", "node_set.segment"))).alias(
                "overlap"
            )
        )
    )
    overlap, hub_size, node_size = map(col, ("overlap", "hub_size", "node_size"))
    similarity = (overlap / (hub_size + node_size - overlap)).alias("similarity")
    return overlaps.filter(measure.is_reached(overlap, hub_size, node_size)).select(
        "hub", "node", similarity
    )


def _build_metric(shingle_words: int, threshold: float) -> _JaccardMetric:
    return _JaccardMetric(shingle_words, Fraction(threshold).limit_denominator(10**6))


def find_jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    A document's set contains its distinct shingles of ``shingle_words`` words, after ASCII lowercasing.
    A shorter text is a single shingle, and long texts are never truncated. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. A null or blank text has an empty set and is never
    linked. Rows with a null id are dropped. If an id has several texts, the one whose set has the largest
    digest is used.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``class_id`` (the smallest id with an identical set).
    """
    measure = _build_metric(shingle_words, threshold)
    with workspace(docs.sparkSession) as persist:
        membership, segments = _find_shared_shingles(docs, measure, persist)
        verify = partial(_verify_pairs, segments=segments, measure=measure)
        roots = link_buckets(
            _assign_buckets(segments), measure.may_link, verify, persist
        ).withColumnRenamed("node", "class_id")
    membership = add_salt(membership, ["doc_id"])
    roots = roots.join(membership.groupBy("class_id").agg(collect_salts()), "class_id")
    return join_salted(membership, roots, ["class_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "class_id").alias("component_id"),
        "class_id",
    )


def find_jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links between the equivalence classes of ``find_jaccard_groups``, and the class membership.

    Links have ``class_id``, a larger ``other_class_id`` and ``similarity``. Membership has ``doc_id``,
    ``n_shingles`` and ``class_id``. A cluster of near-duplicates has quadratically many links, which
    ``find_jaccard_groups`` avoids enumerating.
    """
    measure = _build_metric(shingle_words, threshold)
    with workspace(docs.sparkSession) as persist:
        membership, segments = _find_shared_shingles(docs, measure, persist)
        members = find_duplicate_groups(_assign_buckets(segments), ["bucket"], ["node"])
        members = persist(
            members.withColumns({"group": col("node"), "is_hub": lit(True)})
        )
        links = _verify_pairs(
            persist(pairs_across_groups(members, members, measure.may_link)),
            segments,
            measure,
        )
        return (
            materialize(links.toDF("class_id", "other_class_id", "similarity")),
            membership,
        )
