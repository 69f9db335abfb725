"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than the input, so process about 1 MB of text at a time.
_SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into size-bounded slices, keeping each text whole. An empty batch yields one empty slice."""
    starts = counts_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def padded_bytes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad each text with spaces and return the UTF-8 buffer and offsets. Nulls are treated as empty."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    empty, spaces = (
        pa.scalar(value, pa.large_binary()) for value in (b"", b" " * padding)
    )
    padded = pc.binary_join_element_wise(raw, empty, spaces)
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_hash_list_array(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of hashes to an Arrow column of type ``array<long>``."""
    values = np.concatenate([np.empty(0, np.uint64), *hash_arrays]).view(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(hashes) for hashes in hash_arrays]).astype(np.int32),
        values,
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive word hashes along the last axis into an n-gram hash."""
    count = max(hashes.shape[-1] - n + 1, 0)
    ngrams = hashes[..., :count].copy()
    for offset in range(1, n):
        ngrams *= _GOLDEN
        ngrams += hashes[..., offset : offset + count]
    return mix64(ngrams)


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]`` and the byte offsets
    ``text_starts[t]:text_ends[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = _is_not_space,
    ) -> "Words":
        """Tokenize texts into runs of bytes that satisfy ``is_word_byte``. The default matches ``WORD_PATTERN``."""
        data, text_offsets = padded_bytes(texts, 8)
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1],
            text_offsets[1:] - 8,
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.empty(0, np.uint64)
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_run_lengths(n_chunks)
        remaining_bytes = (lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(
            remaining_bytes, np.uint64(8)
        )
        chunks = uint64_view[self.starts[word_idx] + 8 * chunk_idx] << excess_bits
        prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes * _GOLDEN))[
            np.cumsum(n_chunks) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram that lies within a single text."""
        text_idx, position = expand_run_lengths(
            np.maximum(np.diff(self.bounds) - n + 1, 0)
        )
        return text_idx, self.bounds[text_idx] + position
