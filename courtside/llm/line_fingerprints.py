"""Sparse and plain SimHash fingerprints of a line's words, using only built-in DataFrame functions.

Lines with a similarity of 0.8 differ in a fifth of their plain SimHash bits, so they rarely share a block
wide enough to separate unrelated lines. The join keys are therefore sparse blocks: only a line's few
highest-weighted words (its voters) contribute, and each combination of three produces one 64-bit block by
bitwise majority. An edit changes only some of the blocks, and by the pigeonhole principle two lines share
a block whenever neither has more unmatched words than spare voters (voters beyond the first three).
Candidate pairs are then filtered before verification by the Hamming distance between their plain
SimHashes, which cover all words.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    array_distinct,
    array_except,
    array_size,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    xxhash64,
)

_VOTERS_PER_BLOCK = 3

# Number of independent 64-bit SimHashes that make up the plain SimHash.
_N_SIMHASHES = 3

# Each long packs four per-bit counters into 16-bit lanes. A majority count carries into bit 14 of its lane.
_LANE_BITS = 16
_EVERY_LANE = 0x0001_0001_0001_0001
_CARRY_BIT = 14

# The Hamming radius is this many standard deviations above the mean distance of the least similar matching lines.
_RADIUS_MARGIN = 4


def required_spare_voters(min_similarity: float, recall: float) -> int:
    """Return the number of spare voters needed to achieve ``recall`` at ``min_similarity``, assuming random edits."""

    def intact_block_prob(n_voters: int) -> float:
        probs = (
            min_similarity**n * (1 - min_similarity) ** (n_voters - n)
            for n in range(_VOTERS_PER_BLOCK)
        )
        return 1 - sum(math.comb(n_voters, n) * prob for n, prob in enumerate(probs))

    return next(
        n_spare
        for n_spare in itertools.count()
        if intact_block_prob(_VOTERS_PER_BLOCK + n_spare) ** 2 >= recall
    )


def n_voters(n_spare: int) -> int:
    """Return the number of words per line that contribute to its sparse blocks."""
    return _VOTERS_PER_BLOCK + n_spare


def votes(sorted_codes: Column, n_spare: int) -> Column:
    """Hash the leading word codes into votes. Codes must be distinct and sorted by descending weight.

    Two padding values follow the last word, so even a single word forms a block.
    """
    n_codes = array_size(sorted_codes)
    padded = (
        coalesce(get(sorted_codes, i), n_codes - i - 1)
        for i in range(n_voters(n_spare))
    )
    return F.slice(array(*map(xxhash64, padded)), 1, n_codes + 2)


def _block_votes() -> list[Column]:
    return [get("votes", col("voters")[i]) for i in range(_VOTERS_PER_BLOCK)]


def assign_block_buckets(lines: DataFrame, n_spare: int) -> DataFrame:
    """Explode each line into one row per sparse block, with the block value as ``bucket``.

    Requires the columns ``votes`` and ``n_edits``, the maximum number of edits allowed for the line.
    """
    hashes = _block_votes()
    voter_combinations = itertools.combinations(
        range(n_voters(n_spare)), _VOTERS_PER_BLOCK
    )
    blocks = lines.withColumn(
        "voters", explode(lit(list(map(list, voter_combinations))))
    )
    last_voter_idx = col("voters")[_VOTERS_PER_BLOCK - 1]
    blocks = blocks.filter(
        last_voter_idx < least(size("votes"), col("n_edits") + _VOTERS_PER_BLOCK)
    )
    majority = (
        hashes[0]
        .bitwiseAND(hashes[1])
        .bitwiseOR(hashes[2].bitwiseAND(hashes[0].bitwiseOR(hashes[1])))
    )
    return blocks.withColumn("bucket", majority)


def skipped_votes() -> Column:
    """Return the unused votes that precede a block's last voter, for a row of ``assign_block_buckets``.

    Two lines have disjoint skipped votes only in the first block they share.
    """
    return array_except(
        F.slice("votes", 1, col("voters")[_VOTERS_PER_BLOCK - 1]),
        array(*_block_votes()),
    )


def plain_simhashes(lines: DataFrame) -> DataFrame:
    """Compute the ``simhash`` of distinct ``codes`` per ``node``, dropping lines that could overflow the counters."""
    distinct_codes = array_distinct("codes")
    words = lines.filter(size("codes") < 1 << _CARRY_BIT).select(
        "node", explode(distinct_codes).alias("code")
    )
    seeds = range(_N_SIMHASHES)
    bits = range(_LANE_BITS)
    word_hashes = words.select(
        "node", *[xxhash64("code", lit(seed)).alias(f"bits_{seed}") for seed in seeds]
    )
    sum_exprs = [
        f"sum(shiftright(bits_{s}, {bit}) & {_EVERY_LANE}) AS tally_{s}_{bit}"
        for s in seeds
        for bit in bits
    ]
    carry_bias = ((1 << _CARRY_BIT) - 1 - shiftright("n_distinct", 1)) * _EVERY_LANE
    bit_counts = word_hashes.groupBy("node").agg(
        count("*").alias("n_distinct"), *map(expr, sum_exprs)
    )

    def pack_majority_bits(seed: int) -> Column:
        flags = (
            f"shiftright(tally_{seed}_{bit} + head_start, {_CARRY_BIT}) & {_EVERY_LANE}"
            for bit in bits
        )
        return expr(
            " | ".join(f"shiftleft({lanes}, {bit})" for bit, lanes in enumerate(flags))
        ).alias(f"bits_{seed}")

    simhash = struct("n_distinct", *map(pack_majority_bits, seeds))
    return bit_counts.withColumn("head_start", carry_bias).select(
        "node", simhash.alias("simhash")
    )


def within_radius(left: Column, right: Column, n_edits: Column) -> Column:
    """Check whether two plain SimHashes are within the Hamming radius for ``n_edits``; true if either is null."""
    sizes = (left["n_distinct"], right["n_distinct"])
    n_bits = 64 * _N_SIMHASHES
    # With an even word count, the tie-breaking rule acts as one extra vote.
    cosine = (greatest(*sizes) - n_edits) / sqrt(
        sizes[0].bitwiseOR(1) * sizes[1].bitwiseOR(1)
    )
    flip_prob = acos(least(greatest(cosine, lit(0)), lit(1))) / math.pi
    radius = n_bits * flip_prob + _RADIUS_MARGIN * sqrt(
        n_bits * flip_prob * (1 - flip_prob)
    )
    distance = sum(
        bit_count(left[f"bits_{seed}"].bitwiseXOR(right[f"bits_{seed}"]))
        for seed in range(_N_SIMHASHES)
    )
    return coalesce(distance <= radius, lit(True))
