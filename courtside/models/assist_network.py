"""PageRank on each team's assist network, with edges directed from scorer to passer."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from courtside.functions.measures import sum_columns
from courtside.operators.situations import assist_pairs
from courtside.scaling.sizes import split_by_group_size
from courtside.storage import materialize, scratch

_NETWORK_KEYS = ["season_key", "team"]
_PLAYER_KEYS = [*_NETWORK_KEYS, "player"]

# Maximum relative error of a PageRank score.
_TOLERANCE = 1e-5


def _convergence_threshold(damping: float) -> float:
    """Return the stopping threshold: once no score changes by more than this / N, all are within ``_TOLERANCE``."""
    return _TOLERANCE * (1 - damping)


def _pagerank_in_task(edges: pd.DataFrame, damping: float) -> pd.DataFrame:
    codes, players = pd.factorize(pd.concat([edges["passer"], edges["scorer"]]))
    (passer_idx, scorer_idx), n_players, assists = (
        np.split(codes, 2),
        len(players),
        edges["assists"].to_numpy(float),
    )
    weights = assists / np.bincount(scorer_idx, assists, n_players)[scorer_idx]
    scores = np.full(n_players, 1 / n_players)
    delta = np.inf
    while delta * n_players > _convergence_threshold(damping):
        contribs = damping * np.bincount(
            passer_idx, scores[scorer_idx] * weights, n_players
        )
        new_scores = contribs + (1 - contribs.sum()) / n_players
        scores, delta = new_scores, np.abs(new_scores - scores).max()
    return pd.DataFrame(
        {
            **{name: edges[name].iloc[0] for name in _NETWORK_KEYS},
            "player": players,
            "score": scores,
        }
    )


def _pagerank_with_joins(edges: DataFrame, damping: float) -> DataFrame:
    with scratch(edges.sparkSession) as checkpoint:
        players = checkpoint(_assist_totals(edges))
        weighted_edges = checkpoint(
            edges.withColumnRenamed("scorer", "player")
            .join(players, _PLAYER_KEYS)
            .select(
                *_PLAYER_KEYS,
                "passer",
                (damping * col("assists") / col("assists_received")).alias("share")
            )
        )
        scores = players.select(
            *_PLAYER_KEYS, lit(0.0).alias("score"), lit(1.0).alias("change")
        )
        while not scores.where(
            col("change") > _convergence_threshold(damping)
        ).isEmpty():
            by_passer = weighted_edges.join(scores, _PLAYER_KEYS).groupBy(
                *_NETWORK_KEYS, col("passer").alias("player")
            )
            contribs = by_passer.agg(F.sum(col("score") * col("share")).alias("credit"))
            with_contribs = scores.join(contribs, _PLAYER_KEYS, "left").fillna(
                0.0, ["credit"]
            )
            network_stats = with_contribs.groupBy(*_NETWORK_KEYS).agg(
                count("*").alias("size"), (1 - F.sum("credit")).alias("rest")
            )
            new_score = col("credit") + col("rest") / col("size")
            delta = (F.abs(new_score - col("score")) * col("size")).alias("change")
            scores = checkpoint(
                with_contribs.join(network_stats, _NETWORK_KEYS).select(
                    *_PLAYER_KEYS, delta, new_score.alias("score")
                )
            )
        return materialize(scores.drop("change"))


def _assist_totals(edges: DataFrame) -> DataFrame:
    roles = stack(
        lit(2), "passer", "assists", lit(None), "scorer", lit(None), "assists"
    )
    total_cols = ("assists_given", "assists_received")
    return (
        edges.select(*_NETWORK_KEYS, roles.alias("player", *total_cols))
        .groupBy(*_PLAYER_KEYS)
        .agg(*sum_columns(*total_cols))
        .fillna(0)
    )


def assist_network_rank(plays: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each player's PageRank as a share of team playmaking. Scores sum to 1 per team and season."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(
        assist_pairs(plays).select(*_NETWORK_KEYS, "passer", "scorer", "assists")
    )
    totals = _assist_totals(edges)
    small_networks, large_networks = split_by_group_size(edges, _NETWORK_KEYS)
    scores = small_networks.groupBy(*_NETWORK_KEYS).applyInPandas(
        lambda pdf: _pagerank_in_task(pdf, damping),
        totals.select(*_PLAYER_KEYS).schema.add("score", "double"),
    )
    return totals.join(
        (
            scores
            if large_networks is None
            else scores.unionByName(_pagerank_with_joins(large_networks, damping))
        ),
        _PLAYER_KEYS,
    )
