"""Find connected components of bucketed items without comparing all pairs in each bucket.

Each member is first compared only with its bucket's leader, which connects a cluster of near duplicates
in linear time. A bucket may contain several clusters, so more leaders are sampled while that is cost-effective.
After that, only pairs that span different components can change the result, and all of those are
compared. The components are therefore identical to those of an all-pairs comparison.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from courtside.scaling.components import connected_components
from courtside.scaling.salting import (
    SALTS,
    join_salted,
    add_salt,
    collect_salts,
    find_duplicate_groups,
)
from courtside.storage import Materializer

PairPrefilter = Callable[[Column, Column], Column]

# Larger buckets are split into slices to spread their comparisons across tasks.
_MEMBERS_PER_SLICE = 1024

# Prefiltering this many pairs per member costs about as much as another round of leader sampling.
_PAIRS_PER_DRAW = 256


def pairs_across_groups(
    hubs: DataFrame, members: DataFrame, may_link: PairPrefilter
) -> DataFrame:
    """Return distinct pairs (``hub``, ``node``) that share a bucket, are in different groups and pass the prefilter.

    Both inputs have ``bucket``, ``n_rows`` (the bucket size), ``node``, ``traits``, ``group`` and ``is_hub``.
    """
    n_slices = ceil(col("n_rows") / _MEMBERS_PER_SLICE)
    replicated_hubs = hubs.withColumn(
        "slice", explode(sequence(lit(0), n_slices - 1))
    ).alias("hub")
    sliced_members = members.withColumn(
        "slice", pmod(xxhash64("node"), n_slices)
    ).alias("member")
    is_candidate = (
        (col("hub.group") != col("member.group"))
        & (~col("member.is_hub") | (col("hub.node") < col("member.node")))
        & may_link(col("hub.traits"), col("member.traits"))
    )
    pairs = replicated_hubs.join(sliced_members, ["bucket", "slice"]).filter(
        is_candidate
    )
    return pairs.select(col("hub.node").alias("hub"), col("member.node")).distinct()


def pair_with_leaders(members: DataFrame, may_link: PairPrefilter) -> DataFrame:
    """Pair each member with its bucket's leader (``hub``) and return the distinct pairs that pass the prefilter."""
    with_leader = find_duplicate_groups(
        members, ["bucket"], ["node"], leader=F.min(struct("rank", "node", "traits"))
    )
    is_candidate = (col("node") != col("leader.node")) & may_link(
        col("leader.traits"), col("traits")
    )
    return (
        with_leader.filter(is_candidate)
        .select(col("leader.node").alias("hub"), "node")
        .distinct()
    )


def find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-group buckets. ``is_hub`` marks those outside their bucket's largest group."""
    grouped = members.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    grouped = add_salt(grouped.drop("rank", "root"), ["node"])
    buckets = (
        grouped.groupBy("bucket", "group")
        .agg(count("*").alias("size"), collect_salts())
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "group")).alias("largest"),
            F.sum("size").alias("n_rows"),
            bit_or(SALTS).alias(SALTS),
        )
        .filter(col("largest.size") < col("n_rows"))
    )
    unresolved = join_salted(grouped, buckets, ["bucket"])
    return unresolved.withColumn("is_hub", col("group") != col("largest.group")).drop(
        "largest"
    )


def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated ``roots`` after adding the materialized ``edges`` (``hub``, ``node``)."""
    all_edges = edges.select("hub", "node").union(roots.select("root", "node"))
    return (
        roots if edges.isEmpty() else connected_components(all_edges, [], "hub", "node")
    )


def link_buckets(
    members: DataFrame,
    may_link: PairPrefilter,
    verify: Callable[[DataFrame], DataFrame],
    checkpoint: Materializer,
    roots: DataFrame | None = None,
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``members`` is a materialized table of ``bucket``, ``node``, ``rank`` (lowest is the leader) and ``traits``.
    Two nodes are linked if they share a bucket in which their traits pass ``may_link``, and they also pass
    ``verify``, a filter on pairs (``hub``, ``node``). Passing the ``roots`` of already known components
    skips the initial leader comparison.
    """
    compared_pairs = None
    if roots is None:
        compared_pairs = checkpoint(pair_with_leaders(members, may_link))
        roots = connected_components(verify(compared_pairs), [], "hub", "node")
    prev_n_groups = math.inf
    for iteration in itertools.count():
        unresolved = checkpoint(find_unresolved_members(members, roots))
        hubs = unresolved.filter("is_hub")
        members = unresolved.select("bucket", "node", "traits")
        n_pairs, n_groups = hubs.agg(
            F.sum(col("n_rows").cast("double")), approx_count_distinct("group")
        ).first()
        if not n_pairs:
            return roots
        if (
            n_pairs <= _PAIRS_PER_DRAW * unresolved.count()
            or n_groups > 0.9 * prev_n_groups
        ):
            break
        # Sample groups rather than members, so a large cluster that is already connected is rarely picked.
        sample_key = struct(xxhash64("group", lit(iteration)), "node")
        leaders = hubs.groupBy("bucket").agg(
            min_by(struct("*"), sample_key).alias("hub")
        )
        pairs = pairs_across_groups(
            leaders.select("hub.*"),
            unresolved.withColumn("is_hub", lit(False)),
            may_link,
        )
        roots = merge_components(roots, checkpoint(verify(checkpoint(pairs))))
        prev_n_groups = n_groups
    remaining = pairs_across_groups(hubs, unresolved, may_link)
    if compared_pairs is not None:
        remaining = remaining.join(
            compared_pairs.union(compared_pairs.select("node", "hub")),
            ["hub", "node"],
            "left_anti",
        )
    remaining = checkpoint(remaining)
    return (
        roots
        if remaining.isEmpty()
        else merge_components(roots, checkpoint(verify(remaining)))
    )
