"""Weighted SimHash fingerprints of shingle ranges, and a multi-index for Hamming search (Norouzi et al., 2012)."""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from courtside.llm.words import counts_to_offsets, mix64, expand_run_lengths

# A fingerprint is two 64-bit integers, indexed in one-byte blocks.
N_BITS = 128
_N_BLOCKS = N_BITS // 8

# Approximate limit on the number of index entries scanned per query batch.
_MAX_HITS = 1 << 20


def cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the shingles' signed SimHash votes for each bit, starting with a row of zeros.

    Votes are scaled by the square root of the shingle weight, so the cosine similarity of two ranges
    tracks their shared weight.
    """
    bits = np.unpackbits(
        np.column_stack([hashes, mix64(~hashes)]).view(np.uint8), axis=1
    ).view(np.int8)
    vote_sums = np.zeros((len(hashes) + 1, N_BITS), np.int32)
    np.cumsum(
        (2 * bits - 1) * np.rint(8 * np.sqrt(weights)).astype(np.int32)[:, None],
        axis=0,
        out=vote_sums[1:],
    )
    return vote_sums


def compute_simhashes(
    vote_sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one SimHash row per shingle range ``[start, end)``, given the output of ``cumulative_votes``."""
    return np.packbits(vote_sums[ends] - vote_sums[starts] > 0, axis=1).view(np.uint64)


def compute_hamming_radius(min_similarity: float, recall: float) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` at the given weighted Jaccard similarity."""
    flip_prob = math.acos(2 * min_similarity / (1 + min_similarity)) / math.pi
    pmf = (
        math.comb(N_BITS, n) * flip_prob**n * (1 - flip_prob) ** (N_BITS - n)
        for n in range(N_BITS + 1)
    )
    return next(
        (
            radius
            for radius, cdf in enumerate(itertools.accumulate(pmf))
            if cdf >= recall
        ),
        N_BITS,
    )


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming radius.

    A total of ``radius + 1`` bits is split into per-block thresholds. By the pigeonhole principle, two
    fingerprints within the radius differ by less than the threshold in at least one block. Each block is
    indexed under every value closer than its threshold, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        block_thresholds = np.bincount(
            np.arange(radius + 1) % _N_BLOCKS, minlength=_N_BLOCKS
        )
        blocks, flip_masks = np.nonzero(
            np.bitwise_count(np.arange(256)) < block_thresholds[:, None]
        )
        keys = (
            self._keys(fingerprints)[:, blocks] ^ flip_masks.astype(np.uint16)
        ).ravel()
        self.entries = np.argsort(keys, kind="stable").astype(np.int32) // len(
            flip_masks
        )
        self.counts = np.bincount(keys, minlength=256 * _N_BLOCKS)
        self.starts = counts_to_offsets(self.counts)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint8) + 256 * np.arange(_N_BLOCKS, dtype=np.uint16)

    def _hits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(_MAX_HITS // (_N_BLOCKS * self.counts.max()), 1)
        for start in range(0, len(queries), batch_size):
            keys = self._keys(queries[start : start + batch_size]).ravel()
            key_idx, offsets = expand_run_lengths(self.counts[keys])
            query_idx, entry_idx = (
                start + key_idx // _N_BLOCKS,
                self.entries[self.starts[keys[key_idx]] + offsets],
            )
            halves = zip(queries.T, self.fingerprints.T)
            distance = sum(
                np.bitwise_count(left[query_idx] ^ right[entry_idx])
                for left, right in halves
            )
            yield np.unique(
                (query_idx * len(self.fingerprints) + entry_idx)[
                    distance <= self.radius
                ]
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        return np.divmod(
            np.concatenate([np.empty(0, np.int64), *self._hits(queries)]),
            len(self.fingerprints),
        )
