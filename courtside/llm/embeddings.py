"""Detect near-duplicate embeddings using one small-world graph index per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are hash-partitioned into shards
of bounded size, and one task builds each shard's graph. Every vector then queries every shard of its label:
a task takes a pair of shards, audits recall against brute-force search, increases the beam width until the
audit passes, and verifies the hits in double precision. It returns link counts and a spanning forest instead
of the matching pairs, and Spark merges the forests into connected components.

A label with s shards needs s(s + 1) / 2 such tasks, so labels should be fine-grained, such as cluster ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from courtside.llm.frames import join_decisions, workspace
from courtside.llm.small_world import BATCH_SIZE, SmallWorld
from courtside.llm.words import counts_to_offsets, mix64
from courtside.scaling.components import connected_components
from courtside.scaling.salting import SALTS, join_salted, add_salt, collect_salts
from courtside.storage import Materializer, materialize

# The graphs use single precision, so accept hits this far below the threshold until they are verified.
_TOLERANCE = 1e-4

_AUDIT_QUERIES = 128
_GROUP_KEYS = ["label", "dimensions"]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shuffle_deterministically(table: pa.Table) -> pa.Table:
    """Sort rows into the deterministic pseudorandom order that the graph requires."""
    return table.take(np.argsort(mix64(table["vec_id"].to_numpy().view(np.uint64))))


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on the edges in place, pointing every node at the smallest node in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


@dataclass(frozen=True)
class _NeighborSearch:
    """Executor-side steps of the approximate nearest neighbor search."""

    threshold: float
    min_recall: float
    degree: int
    beam: int

    def index(self, shard: pa.Table) -> pa.Table:
        """Build the shard's graph and add ``links``: each vector's neighbors in its layers, bottom layer first."""
        shard = _shuffle_deterministically(shard)
        layers = SmallWorld.build(
            _unit_vectors(shard), self.degree, 2 * self.degree
        ).layers
        links = [
            np.concatenate([layer[node] for layer in layers if node < len(layer)])
            for node in range(len(shard))
        ]
        return shard.append_column("links", pa.array(links, pa.list_(pa.int32())))

    def _graph(self, shard: pa.Table, vectors: np.ndarray) -> SmallWorld:
        adjacency_lists = (
            pc.list_flatten(shard["links"]).to_numpy().reshape(-1, 2 * self.degree)
        )
        layer_counts = pc.list_value_length(shard["links"]).to_numpy() // (
            2 * self.degree
        )
        offsets = counts_to_offsets(layer_counts)[:-1]
        layers = [
            adjacency_lists[offsets[layer_counts > layer] + layer]
            for layer in range(layer_counts.max())
        ]
        return SmallWorld(vectors.astype(np.float32), layers)

    def _hits(self, graph: SmallWorld, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a boolean query-by-node matrix of hits, using brute force if the beam covers the whole shard."""
        min_cosine = self.threshold - _TOLERANCE
        if beam >= len(graph.vectors):
            return queries @ graph.vectors.T >= min_cosine
        nodes, cosines = graph.search(queries, beam)
        hits = np.zeros((len(queries), len(graph.vectors)), bool)
        query_idx, rank = np.nonzero(cosines >= min_cosine)
        hits[query_idx, nodes[query_idx, rank]] = True

        # A beam saturated with hits indicates a dense cluster, so expand breadth-first along
        # incoming and outgoing links until no new hits are found.
        saturated = np.flatnonzero(cosines[:, -1] >= min_cosine)
        links = graph.layers[0]
        new_hits = hits[saturated].any(axis=0)
        visited = np.zeros(len(links), bool)
        while new_hits.any():
            adjacent = new_hits | new_hits[links].any(axis=1)
            adjacent[links[new_hits]] = True
            frontier = np.flatnonzero(adjacent & ~visited)
            hits[np.ix_(saturated, frontier)] = (
                queries[saturated] @ graph.vectors[frontier].T >= min_cosine
            )
            new_hits = hits[saturated].any(axis=0) & ~visited
            visited |= adjacent
        return hits

    def _audit(self, graph: SmallWorld, queries: np.ndarray) -> tuple[int, float]:
        """Double the beam width until recall against brute force reaches ``min_recall``; return the width and recall.

        A sample of real queries may have no near-duplicates, so synthetic probes generated at the threshold
        similarity to shard vectors must also pass. Recall is macro-averaged over queries so that dense clusters
        cannot hide misses.
        """
        rng = np.random.default_rng(0)
        anchors = graph.vectors[
            rng.permutation(len(graph.vectors))[:_AUDIT_QUERIES]
        ].astype(np.float64)
        noise = rng.normal(size=anchors.shape)
        probes = anchors + noise * np.sqrt(1 - self.threshold**2) / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        probes /= np.linalg.norm(probes, axis=1, keepdims=True)
        samples = [queries[rng.permutation(len(queries))[:_AUDIT_QUERIES]], probes]

        def compute_recall(sample: np.ndarray, beam: int) -> float:
            ground_truth = sample @ graph.vectors.T >= self.threshold - _TOLERANCE / 2
            n_true = ground_truth.sum(axis=1)
            n_found = (ground_truth & self._hits(graph, sample, beam)).sum(axis=1)
            return (
                (n_found[n_true > 0] / n_true[n_true > 0]).mean()
                if n_true.any()
                else 1.0
            )

        beam = self.beam
        while (
            recall := min(compute_recall(sample, beam) for sample in samples)
        ) < self.min_recall:
            beam *= 2
        return beam, recall

    def link(self, tile: pa.Table) -> pa.Table:
        """Link near-duplicates across two shards or within one; return each vector's link count and component root."""
        shards = [
            _shuffle_deterministically(tile.filter(pc.field("shard") == shard))
            for shard in np.unique(tile["shard"])
        ]
        vectors = [_unit_vectors(shard) for shard in shards]
        hits = np.zeros((len(shards[0]), len(shards[-1])), bool)
        audits = []
        for shard, shard_vectors, queries, hits_view in zip(
            shards, vectors, reversed(vectors), (hits.T, hits)
        ):
            graph = self._graph(shard, shard_vectors)
            audits.append(self._audit(graph, queries))
            for start in range(0, len(queries), BATCH_SIZE):
                query_idx, node_idx = np.nonzero(
                    self._hits(
                        graph, queries[start : start + BATCH_SIZE], audits[-1][0]
                    )
                )
                hits_view[start + query_idx, node_idx] = True
                if len(shards) == 1:
                    hits_view[node_idx, start + query_idx] = True

        table = pa.concat_tables(shards)
        ids = table["vec_id"].to_numpy()
        n_copies = table["n_copies"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for start in range(0, len(hits), BATCH_SIZE):
            block = hits[start : start + BATCH_SIZE]
            columns = np.flatnonzero(block.any(axis=0))
            cosines = vectors[0][start : start + BATCH_SIZE] @ vectors[-1][columns].T
            src, dst = np.nonzero(block[:, columns] & (cosines >= self.threshold))
            src = src + start
            dst = columns[dst] + len(table) - len(shards[-1])
            src, dst = src[src < dst], dst[src < dst]
            np.add.at(n_links, np.append(src, dst), n_copies[np.append(dst, src)])
            _union_components(roots, src, dst)
        beams, recalls = zip(*audits)
        audit = {
            "beam": np.full(len(ids), max(beams)),
            "audit_recall": np.full(len(ids), min(recalls)),
        }
        return pa.table(
            {"vec_id": ids, "n_links": n_links, "root": ids[roots], **audit}
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select rows with an id, a label and a finite nonzero embedding, deduplicated by ``vec_id``."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = vectors.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
    valid_df = valid_df.filter(exists("embedding", lambda x: x != 0))
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("row")
    )
    return deduplicated_df.select(col("vec_id").cast("long"), "row.*")


def _search_tiles(
    distinct_df: DataFrame,
    search: _NeighborSearch,
    shard_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    salted_df = add_salt(
        distinct_df.withColumn("dimensions", size("embedding")), ["vec_id"]
    )
    shard_counts_df = salted_df.groupBy(*_GROUP_KEYS).agg(
        ceil(count("*") / shard_size).alias("n_shards"), collect_salts()
    )
    sharded_df = join_salted(salted_df, shard_counts_df, _GROUP_KEYS).withColumn(
        "shard", pmod(xxhash64("vec_id"), col("n_shards"))
    )
    graph_schema = sharded_df.withColumn("links", lit(None).cast("array<int>")).schema

    def index_shard(shard: pa.Table) -> pa.Table:
        return search.index(shard)

    def link_tile(tile: pa.Table) -> pa.Table:
        return search.link(tile)

    graphs_df = materialize_temp(
        sharded_df.groupBy(*_GROUP_KEYS, "shard").applyInArrow(
            index_shard, graph_schema
        )
    )
    replicated_df = graphs_df.withColumn(
        "partner", explode(sequence(lit(0), col("n_shards") - 1))
    )
    tiles = replicated_df.withColumn(
        "tile", sort_array(array("shard", "partner"))
    ).groupBy(*_GROUP_KEYS, "tile")
    return materialize_temp(
        tiles.applyInArrow(
            link_tile,
            "vec_id long, n_links long, root long, beam long, audit_recall double",
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 8192,
    min_recall: float = 0.98,
    degree: int = 16,
    beam: int = 24,
) -> DataFrame:
    """Add ``n_links``, ``component_id``, ``kept`` and audit columns to vectors (``vec_id``, ``embedding``, ``label``).

    Vectors with the same label and dimension are linked if the search finds a cosine similarity of at least
    ``threshold``. ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks the vector with that id. ``beam`` and ``audit_recall`` are the maximum beam width and minimum
    recall across the vector's searches. Each task holds two shards of about ``shard_size`` vectors in memory,
    plus one byte per cross-shard pair.

    A row is kept and has no links if its id, label or vector is null, or if the vector is empty, all zeros,
    or contains a null or non-finite value. Rows sharing an id are represented by the valid row with the
    greatest (``label``, ``embedding``).
    """
    if not (
        0 < threshold <= 1 and min_recall <= 1 and min(shard_size, beam, degree - 1) > 0
    ):
        raise ValueError(
            "threshold and min_recall are shares; shard_size and beam are positive; degree is 2 or more"
        )
    with workspace(vectors.sparkSession) as materialize_temp:
        salted_df = add_salt(
            materialize_temp(_select_valid_vectors(vectors)), ["vec_id"]
        )
        dedup_keys = ["label", "embedding"]
        groups_df = materialize_temp(
            salted_df.groupBy(*dedup_keys).agg(
                F.min("vec_id").alias("node"),
                count("*").alias("n_copies"),
                collect_salts(),
            )
        )
        distinct_df = groups_df.drop(SALTS).withColumnRenamed("node", "vec_id")
        links_df = _search_tiles(
            distinct_df,
            _NeighborSearch(threshold, min_recall, degree, beam),
            shard_size,
            materialize_temp,
        )
        totals_df = links_df.groupBy(col("vec_id").alias("node")).agg(
            F.sum("n_links").alias("n_links"),
            F.max("beam").alias("beam"),
            F.min("audit_recall").alias("audit_recall"),
        )
        components_df = groups_df.join(totals_df, "node").join(
            connected_components(links_df, [], "vec_id", "root"), "node", "left"
        )
        decisions_df = materialize(
            join_salted(salted_df, components_df, dedup_keys).drop(*dedup_keys)
        )

    def build_result(decision: Column) -> Column:
        component_id = coalesce(decision["root"], decision["node"], col("vec_id"))
        return struct(
            coalesce(decision["n_links"] + decision["n_copies"] - 1, lit(0)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            decision["beam"].alias("beam"),
            decision["audit_recall"].alias("audit_recall"),
        )

    fields = ["n_links", "component_id", "kept", "beam", "audit_recall"]
    return join_decisions(vectors, decisions_df, "vec_id", build_result, fields)
