"""Score a text's novelty by the fraction of its byte 4-grams that are unseen in the training data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtside.llm.words import padded_bytes

# Maps A-Z to lower case and non-letter ASCII to zero, so numbers and markup never count as unseen.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 0
    for byte in range(256)
)

# N-grams are mapped to a table of 2**_SLOT_BITS slots with Knuth's multiplicative hash.
_MULTIPLIER = np.uint32(2654435761)
_SLOT_BITS = 22

# Smoothing prior: this many known n-grams are added to every text, since one unusual word is weak evidence.
_PRIOR_NGRAMS = 24

# Approximate number of training windows per batch, which keeps the intermediate arrays small.
_BATCH_WINDOWS = 1024


def _compute_ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the n-gram at each byte (0 if it has no letters) and each text's start offset."""
    data, offsets = padded_bytes(texts, 4)
    case_folded = data.tobytes().translate(_CASE_FOLD_TABLE)
    ngrams = np.ndarray(len(data), "<u4", bytes(3) + case_folded, strides=1)
    return ngrams * _MULTIPLIER >> np.uint32(32 - _SLOT_BITS), offsets


@dataclass(frozen=True)
class KnownRuns:
    """A lookup table that flags unseen n-grams, with the baseline rate of unseen n-grams for each language."""

    is_new: np.ndarray
    usual_shares: np.ndarray

    @classmethod
    def of(
        cls, windows: pa.Array, sources: np.ndarray, labels: np.ndarray
    ) -> "KnownRuns":
        """Build the lookup table and baseline rates from training windows. ``sources`` must be sorted.

        An n-gram is known if it occurs in at least two source texts, so one mislabelled text cannot make it known.
        Baseline rates are calibrated by leaving out each window's own source text.
        """
        batch_bounds = np.unique(
            [*np.searchsorted(sources, sources[::_BATCH_WINDOWS]), len(sources)]
        )
        batches = list(map(slice, batch_bounds, batch_bounds[1:]))
        source_indices = np.unique(sources, return_inverse=True)[1]
        n_sources = np.zeros(1 << _SLOT_BITS, np.uint8)
        for batch in batches:
            slots, offsets = _compute_ngram_slots(windows[batch])
            source_slot_keys = np.unique(
                np.repeat(source_indices[batch], np.diff(offsets)) << _SLOT_BITS | slots
            )
            seen_slots, counts = np.unique(
                source_slot_keys % len(n_sources), return_counts=True
            )
            n_sources[seen_slots] = np.minimum(n_sources[seen_slots] + counts, 3)
        n_unseen, n_ngrams = np.ones((2, labels.max() + 1))
        for batch in batches:
            slots, offsets = _compute_ngram_slots(windows[batch])
            ngram_labels = np.repeat(labels[batch], np.diff(offsets))[slots > 0]
            slots = slots[slots > 0]
            n_unseen += np.bincount(
                ngram_labels[n_sources[slots] < 3], minlength=len(n_unseen)
            )
            n_ngrams += np.bincount(ngram_labels, minlength=len(n_ngrams))
        return cls(np.append(False, n_sources[1:] < 2), n_unseen / n_ngrams)

    def novelty(self, texts: pa.Array, languages: np.ndarray) -> np.ndarray:
        """Score each text from 0 (unseen n-gram rate at or below its language's baseline) towards 1 (all unseen)."""
        slots, offsets = _compute_ngram_slots(texts)
        positions = np.flatnonzero(self.is_new.take(slots)), np.flatnonzero(slots == 0)
        n_unseen, n_blank = (
            np.diff(np.searchsorted(indices, offsets)) for indices in positions
        )
        n_ngrams = np.diff(offsets) - n_blank
        n_expected = self.usual_shares[languages] * n_ngrams
        return np.maximum(n_unseen - n_expected, 0) / (
            n_ngrams - n_expected + _PRIOR_NGRAMS
        )
