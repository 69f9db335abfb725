"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each window has the same word count as a benchmark item. Its SimHash is looked up in a multi-index of
item fingerprints, which returns every item within the Hamming radius. Candidates are then verified
by the weighted Jaccard similarity of their shingles.

The fraction of a window's weight that occurs anywhere in the benchmark is an upper bound on its similarity
to any item. A single corpus scan uses this bound to extract the passages that could reach the threshold,
with no false negatives. Only those passages are shuffled, to tasks that each index one shard of the items.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courtside.llm.frames import unused_column_name, workspace
from courtside.llm.hamming import (
    HammingIndex,
    compute_hamming_radius,
    cumulative_votes,
    compute_simhashes,
)
from courtside.llm.words import (
    Words,
    counts_to_offsets,
    ngram_hashes,
    iter_batch_slices,
)
from courtside.scaling.sizes import is_broadcastable
from courtside.storage import materialize

_MATCHES_TYPE = (
    "array<struct<item_id: long, start: int, n_words: int, similarity: double>>"
)

# Key texts by id and digest, since rows with the same id may have different text.
_TEXT_KEY_FIELDS = {"doc_id": pa.int64(), "digest": pa.int64()}
_PASSAGE_SCHEMA = pa.schema(
    {
        **_TEXT_KEY_FIELDS,
        "first_word": pa.int32(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {**_TEXT_KEY_FIELDS, "item_id": pa.int64(), "item_digest": pa.int64()}
    | {"start": pa.int32(), "n_words": pa.int32(), "similarity": pa.float64()}
)

# Number of window start positions fingerprinted at a time. Bounds the size of the SimHash vote table.
_CHUNK_SIZE = 8192

# Target passage bytes per search task.
_TASK_BYTES = 16 << 20


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return (
        (data > 127)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


@dataclass(frozen=True)
class _Shingles:
    """Shingles for a batch of texts, indexed by first word and weighted by byte length, since long words are rarer.

    Text ``t`` owns shingles ``firsts[t]:ends[t]``; shingles outside these ranges cross a text boundary.
    """

    words: Words
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    weight_before: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "_Shingles":
        """Tokenize texts into lowercase alphanumeric words and build their ``n``-word shingles."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        words = Words.of(normalized, _is_letter_or_digit)
        cum_bytes = counts_to_offsets(words.ends - words.starts)
        starts = words.bounds[:-1]
        weights = cum_bytes[n:] - cum_bytes[:-n]
        ends = np.maximum(words.bounds[1:] - n + 1, starts)
        return cls(
            words,
            starts,
            ends,
            ngram_hashes(words.hashes(), n),
            weights,
            counts_to_offsets(weights),
        )

    def text_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, starts, side="right") - 1

    def weight(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.weight_before[ends] - self.weight_before[starts]

    def votes(self, start: int, end: int) -> np.ndarray:
        return cumulative_votes(self.hashes[start:end], self.weights[start:end])

    def bag(self, start: int, end: int) -> Counter:
        weight_by_shingle = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            weight_by_shingle[shingle] += weight
        return weight_by_shingle


def _weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def _bit_positions(hashes: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte index and bit mask of each shingle hash in a bitmap of ``n_bytes``."""
    return hashes.view(np.int64) & (n_bytes - 1), np.uint8(1) << (
        hashes >> np.uint64(61)
    ).astype(np.uint8)


@dataclass(frozen=True)
class _ShinglePrefilter:
    """A bitmap of item shingle hashes, with the minimum and maximum item size in each size band."""

    shingle_words: int
    min_similarity: float
    bits: np.ndarray
    bands: list[tuple[int, int]]

    def known_before(self, shingles: _Shingles) -> np.ndarray:
        """Return exclusive prefix sums of the weights of bitmap hits (shingles that may occur in the items)."""
        byte_idx, mask = _bit_positions(shingles.hashes, len(self.bits))
        return counts_to_offsets(shingles.weights * (self.bits[byte_idx] & mask > 0))

    def _hopeful_runs(
        self, shingles: _Shingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ranges covering every window with enough hit weight, using one coarse test per size band."""
        cum_weight = shingles.weight_before
        cum_hits = self.known_before(shingles)
        for min_size, max_size in self.bands:
            min_weight = cum_weight[min_size:] - cum_weight[:-min_size]
            max_hit_weight = (
                np.pad(cum_hits, (0, max_size), "edge")[max_size:] - cum_hits
            )[: len(min_weight)]
            starts = np.flatnonzero(max_hit_weight / min_weight >= self.min_similarity)
            ends = np.minimum(
                starts + max_size, shingles.ends[shingles.text_at(starts)]
            )
            yield starts[ends - starts >= min_size], ends[ends - starts >= min_size]
        sizes = shingles.ends - shingles.firsts
        is_short = (sizes > 0) & (sizes < max(max_size for _, max_size in self.bands))
        starts = shingles.firsts[is_short]
        ends = shingles.ends[is_short]
        is_candidate = (cum_hits[ends] - cum_hits[starts]) / shingles.weight(
            starts, ends
        ) >= self.min_similarity
        yield starts[is_candidate], ends[is_candidate]

    def passages(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Extract candidate passages from a batch of documents, merging overlapping ranges."""
        shingles = _Shingles.of(docs["text"], self.shingle_words)
        starts, ends = (
            np.sort(np.concatenate(bounds))
            for bounds in zip(*self._hopeful_runs(shingles))
        )
        is_new_passage = starts >= np.append(0, ends[:-1])
        starts = starts[is_new_passage]
        ends = ends[np.roll(is_new_passage, -1)]
        words = shingles.words
        text_idx = shingles.text_at(starts)
        spans = zip(words.starts[starts], words.ends[ends + self.shingle_words - 2])
        is_whole = (starts == shingles.firsts[text_idx]) & (
            ends == shingles.ends[text_idx]
        )
        texts = [words.data[start:end].tobytes() for start, end in spans]
        keys = [docs[name].take(text_idx) for name in _TEXT_KEY_FIELDS]
        return pa.record_batch(
            [*keys, starts - shingles.firsts[text_idx], is_whole, texts],
            schema=_PASSAGE_SCHEMA,
        )


class _ItemIndex:
    """An index over one shard of benchmark items, with one Hamming index per item size (in shingles)."""

    def __init__(
        self, shingle_words: int, min_similarity: float, radius: int, items: pa.Array
    ):
        self.items = _Shingles.of(items, shingle_words)
        bitmap = np.zeros(2 << len(self.items.hashes).bit_length(), np.uint8)
        np.bitwise_or.at(bitmap, *_bit_positions(self.items.hashes, len(bitmap)))
        self.screen = _ShinglePrefilter(shingle_words, min_similarity, bitmap, bands=[])
        sizes = self.items.ends - self.items.firsts
        self.of_size = {
            int(size): np.flatnonzero(sizes == size)
            for size in np.unique(sizes[sizes > 0])
        }
        self.indexes = {
            size: HammingIndex(
                np.concatenate(list(map(self._simhash, item_indices))), radius
            )
            for size, item_indices in self.of_size.items()
        }

    def _simhash(self, item_idx: int) -> np.ndarray:
        return compute_simhashes(
            self.items.votes(self.items.firsts[item_idx], self.items.ends[item_idx]),
            [0],
            [-1],
        )

    def _candidates(self, shingles: _Shingles, is_whole: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, start, end, item index, similarity upper bound) for windows within the Hamming radius.

        Within each chunk and item size, candidates are sorted by descending upper bound.
        """
        cum_hits = self.screen.known_before(shingles)
        threshold = self.screen.min_similarity
        for offset in range(0, len(shingles.hashes), _CHUNK_SIZE):
            votes = shingles.votes(
                offset, offset + _CHUNK_SIZE + max(self.of_size, default=0)
            )
            all_starts = np.arange(
                offset, min(offset + _CHUNK_SIZE, len(shingles.hashes))
            )
            text_idx = shingles.text_at(all_starts)
            remaining = shingles.ends[text_idx] - all_starts
            is_doc_start = is_whole[text_idx] & (
                all_starts == shingles.firsts[text_idx]
            )
            for size, index in self.indexes.items():
                fits = remaining >= np.where(is_doc_start, 1, size)
                starts = all_starts[fits]
                ends = all_starts[fits] + np.minimum(remaining[fits], size)
                is_candidate = (cum_hits[ends] - cum_hits[starts]) / shingles.weight(
                    starts, ends
                ) >= threshold
                starts = starts[is_candidate]
                ends = ends[is_candidate]
                window_idx, entry_idx = index.search(
                    compute_simhashes(votes, starts - offset, ends - offset)
                )
                starts = starts[window_idx]
                ends = ends[window_idx]
                item_idx = self.of_size[size][entry_idx]
                item_weight = self.items.weight(
                    self.items.firsts[item_idx], self.items.ends[item_idx]
                )
                max_intersection = np.minimum(
                    cum_hits[ends] - cum_hits[starts], item_weight
                )
                upper_bound = max_intersection / (
                    shingles.weight(starts, ends) + item_weight - max_intersection
                )
                order, columns = np.argsort(-upper_bound, kind="stable"), (
                    text_idx[starts - offset],
                    starts,
                    ends,
                    item_idx,
                    upper_bound,
                )
                yield from zip(*(values[order].tolist() for values in columns))

    def best_windows(
        self, passages: pa.Array, is_whole: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (passage index, item index, start, word count, similarity) for the best window per passage and item."""
        shingles = _Shingles.of(passages, self.screen.shingle_words)
        best_matches = {}
        for text_idx, start, end, item_idx, upper_bound in self._candidates(
            shingles, is_whole
        ):
            current_best = best_matches.get(
                (text_idx, item_idx), (self.screen.min_similarity,)
            )
            if (upper_bound, -start) > current_best:
                item_bag = self.items.bag(
                    self.items.firsts[item_idx], self.items.ends[item_idx]
                )
                candidate = (
                    _weighted_jaccard(shingles.bag(start, end), item_bag),
                    -start,
                    end - start,
                )
                if candidate > current_best:
                    best_matches[text_idx, item_idx] = candidate
        for (text_idx, item_idx), (similarity, neg_start, size) in best_matches.items():
            yield text_idx, item_idx, -neg_start - int(
                shingles.firsts[text_idx]
            ), size + self.screen.shingle_words - 1, similarity


def _build_prefilter(
    items: DataFrame, shingle_words: int, min_similarity: float, n_bytes: int
) -> _ShinglePrefilter:
    """Build the prefilter by shingling the items on the executors.

    Only a bitmap of ``n_bytes`` (a power of two) and the distinct item sizes are collected to the driver.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap, sizes = np.zeros(n_bytes, np.uint8), set()
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            shingles = _Shingles.of(texts, shingle_words)
            np.bitwise_or.at(
                bitmap,
                *_bit_positions(
                    shingles.hashes[shingles.words.runs(shingle_words)[1]], n_bytes
                )
            )
            sizes.update((shingles.ends - shingles.firsts).tolist())
        bitmap64 = bitmap.view(np.int64)
        for is_size, keys, values in (
            (False, np.flatnonzero(bitmap64), bitmap64[bitmap64 != 0]),
            (True, [*sizes], [*sizes]),
        ):
            keys = pa.array(keys, pa.int32())
            values = pa.array(values, pa.int64())
            yield pa.record_batch(
                {"is_size": pa.repeat(is_size, len(keys)), "key": keys, "value": values}
            )

    summary = items.select("text").mapInArrow(
        summarize_partition, "is_size boolean, key int, value long"
    )
    summary = (
        summary.groupBy("is_size", "key").agg(bit_or("value").alias("value")).toArrow()
    )
    is_size, keys, values = (column.to_numpy() for column in summary.columns)
    bitmap64 = np.zeros(n_bytes // 8, np.int64)
    sizes = values[is_size & (values > 0)]
    bitmap64[keys[~is_size]] = values[~is_size]
    powers = np.log2(sizes).astype(int)
    bands = [
        (int(sizes[powers == power].min()), int(sizes[powers == power].max()))
        for power in np.unique(powers)
    ]
    return _ShinglePrefilter(
        shingle_words, min_similarity, bitmap64.view(np.uint8), bands
    )


def _count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 1


def _find_matches(
    passages: DataFrame,
    items: DataFrame,
    n_shards: int,
    build_index: Callable[[pa.Array], _ItemIndex],
) -> DataFrame:
    """Match every passage block against every item shard, processing each pair in a task of bounded size."""
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(_count_text_bytes(passages) / _TASK_BYTES, 2 * parallelism / n_shards)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        df = df.withColumn(
            bucket_col, pmod(xxhash64(*df.columns), lit(n_buckets)).cast("int")
        )
        df = df.withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        return df.repartition(n_blocks * n_shards, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = []
        texts = block["text"].combine_chunks()
        is_whole = block["is_whole"].to_numpy()
        if len(block) and len(shard):
            index = build_index(shard["text"].combine_chunks())
            for rows in iter_batch_slices(texts):
                windows = index.best_windows(texts[rows], is_whole[rows])
                matches += [
                    (rows.start + text_idx, *rest) for text_idx, *rest in windows
                ]
        if not matches:
            return _MATCH_SCHEMA.empty_table()
        passage_idx, item_idx, start, n_words, similarity = map(pa.array, zip(*matches))
        block, shard = block.drop_columns("text").take(passage_idx), shard.drop_columns(
            "text"
        ).take(item_idx)
        keys = [
            *(block[name] for name in _TEXT_KEY_FIELDS),
            shard["item_id"],
            shard["item_digest"],
        ]
        return pa.table(
            [*keys, pc.add(block["first_word"], start), n_words, similarity],
            schema=_MATCH_SCHEMA,
        )

    blocks = bucket_and_replicate(passages, "block", n_blocks, "shard", n_shards)
    shards = bucket_and_replicate(items, "shard", n_shards, "block", n_blocks)
    return blocks.cogroup(shards).applyInArrow(
        search_block, from_arrow_schema(_MATCH_SCHEMA)
    )


def find_contaminated_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    min_similarity: float = 0.6,
    max_index_bytes: int = 2 << 20,
    max_screen_bytes: int = 32 << 20,
    recall: float = 0.9999,
) -> DataFrame:
    """Return the best matching window for each text and each ``benchmark`` item (``item_id``, ``text``) found in it.

    Output columns are ``doc_id``, the text's ``digest``, ``item_id``, ``start`` (zero-based word offset), ``n_words``
    and ``similarity``. Ties go to the earliest window. Case and punctuation are ignored. Exact matches are always
    found. The Hamming radius is chosen so that a window at exactly ``min_similarity`` is found with probability
    ``recall``. A text shorter than the item is compared in full, and long texts are never truncated.

    Texts and items that are null or shorter than one shingle never match. Duplicate rows and items are counted
    once, and null ids are preserved. The corpus is scanned once regardless of benchmark size. Each task indexes
    about ``max_index_bytes`` of items, and the prefilter sent to all tasks is limited to ``max_screen_bytes``;
    neither limit affects the result.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and min_similarity must be above 0 and at most 1"
        )
    text = make_valid_utf8("text").alias("text")
    digest = xxhash64("text")
    items = benchmark.select(
        col("item_id").cast("long"), digest.alias("item_digest"), text
    )
    texts = docs.select(col("doc_id").cast("long"), digest.alias("digest"), text)
    with workspace(docs.sparkSession) as materialize_temp:
        items = materialize_temp(items.where(length("text") > 0).distinct())
        n_bytes = _count_text_bytes(items)
        prefilter_bytes = 1 << max(min(n_bytes, max_screen_bytes).bit_length() - 1, 3)
        prefilter = _build_prefilter(
            items, shingle_words, min_similarity, prefilter_bytes
        )

        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                prefilter.passages(batch[rows])
                for batch in batches
                for rows in iter_batch_slices(batch["text"])
            )

        passages = materialize_temp(
            texts.where(lit(bool(prefilter.bands))).mapInArrow(
                extract_passages, from_arrow_schema(_PASSAGE_SCHEMA)
            )
        )
        build_index = partial(
            _ItemIndex,
            shingle_words,
            min_similarity,
            compute_hamming_radius(min_similarity, recall),
        )
        matches_df = _find_matches(
            passages, items, math.ceil(n_bytes / max_index_bytes), build_index
        )
        best_match = F.min(
            struct(-col("similarity"), "start", "n_words", "similarity")
        ).alias("best")
        matches_df = matches_df.groupBy(
            *_TEXT_KEY_FIELDS, "item_id", "item_digest"
        ).agg(best_match)
        return materialize(
            matches_df.select(
                *_TEXT_KEY_FIELDS,
                "item_id",
                "best.start",
                "best.n_words",
                "best.similarity"
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add a ``matches`` array with ``item_id``, ``start``, ``n_words`` and ``similarity`` for each item in ``text``.

    Each row gets only the matches for its own text. See ``find_contaminated_texts`` for ``options`` and edge cases.
    """
    matches_df = find_contaminated_texts(docs, benchmark, **options)
    temp_col = unused_column_name(docs)
    matches = sort_array(
        collect_list(struct("item_id", "start", "n_words", "similarity"))
    ).alias("matches")
    per_text_df = (
        matches_df.groupBy(*_TEXT_KEY_FIELDS)
        .agg(matches)
        .select(struct("*").alias(temp_col))
    )
    join_condition = col(temp_col)["doc_id"].eqNullSafe(col("doc_id")) & (
        col(temp_col)["digest"] == xxhash64("text")
    )
    joined_df = docs.join(
        per_text_df.hint("broadcast" if is_broadcastable(matches_df) else "merge"),
        join_condition,
        "left",
    )
    return joined_df.withColumn(
        "matches", coalesce(col(temp_col)["matches"], array().cast(_MATCHES_TYPE))
    ).drop(temp_col)
