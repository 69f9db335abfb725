"""Playing styles, modelled as the distribution of a player's actions over eight categories."""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sqrt,
    xxhash64,
)

from courtside.functions.keys import season_key
from courtside.functions.measures import is_action
from courtside.models.neighbours import nearest_neighbours
from courtside.operators.seasons import PLAYER_SEASON_KEYS
from courtside.scaling.games import distinct_plays
from courtside.storage import cached, materialize

STYLE_FLAGS = {
    "fg2_attempts": ("fg2_missed", "fg2_made", "dunk_made"),
    "fg3_attempts": ("fg3_missed", "fg3_made"),
    "ft_attempts": ("ft_missed", "ft_made"),
    "rebounds": ("off_rebounds", "def_rebounds"),
    "assists": ("assists",),
    "steals": ("steals",),
    "blocks": ("blocks",),
    "turnovers": ("turnovers",),
}

_MIN_TASKS, _PROFILES_PER_TASK = 4, 20_000


def style_counts() -> list[Column]:
    """Return aggregate expressions that count the plays in each ``STYLE_FLAGS`` category."""
    return [
        count_if(is_action(*flags)).alias(name) for name, flags in STYLE_FLAGS.items()
    ]


def style_profiles(plays: DataFrame, min_events: int = 30) -> DataFrame:
    """Build a ``vector`` of the eight category shares for each player-season with at least ``min_events`` events."""
    shares = array(*[col(name) / col("n_events") for name in STYLE_FLAGS])
    return (
        distinct_plays(
            plays.filter(
                is_action(*sum(STYLE_FLAGS.values(), ())) & col("player").isNotNull()
            )
        )
        .groupBy(season_key(), "team", "player")
        .agg(count("*").alias("n_events"), *style_counts())
        .filter(col("n_events") >= min_events)
        .select(*PLAYER_SEASON_KEYS, "n_events", shares.alias("vector"))
    )


def similar_players(plays: DataFrame, k: int = 5) -> DataFrame:
    """Find each player-season's exact ``k`` nearest neighbours by style among other players' seasons."""
    id_columns = {
        "id": monotonically_increasing_id(),
        "owner": xxhash64("team", "player"),
    }
    profiles = materialize(style_profiles(plays).withColumns(id_columns))
    other_profiles = profiles.select(
        *[col(name).alias(f"other_{name}") for name in ("id", *PLAYER_SEASON_KEYS)]
    )
    neighbours = (
        nearest_neighbours(profiles, k)
        .join(profiles, "id")
        .join(other_profiles, "other_id")
    )
    return neighbours.select(
        *PLAYER_SEASON_KEYS, "rank_no", *other_profiles.columns[1:], "distance"
    )


def _assign_archetypes(profiles: DataFrame, k: int, n_init: int) -> DataFrame:
    """Add ``archetype`` by running k-means on the distinct vectors, weighted by frequency."""
    vector_counts = profiles.groupBy("vector").count()
    n_distinct = vector_counts.count()
    if n_distinct <= k:
        vectors = lit(sorted(row["vector"] for row in vector_counts.take(k))).cast(
            "array<array<double>>"
        )
        return profiles.withColumn(
            "archetype", (array_position(vectors, col("vector")) - 1).cast("int")
        )

    # K-means initialization depends on partitioning and row order, so derive both from the data alone.
    n_partitions = max(_MIN_TASKS, math.ceil(n_distinct / _PROFILES_PER_TASK))
    partitioned = vector_counts.repartition(
        n_partitions, "vector"
    ).sortWithinPartitions("vector")
    with cached(
        partitioned.select(array_to_vector("vector").alias("features"), "count")
    ) as training:
        estimators = [
            KMeans(
                k=k,
                seed=seed,
                maxIter=200,
                tol=1e-6,
                weightCol="count",
                predictionCol="archetype",
            )
            for seed in range(n_init)
        ]
        with ThreadPoolExecutor(n_init) as pool:
            models = list(
                pool.map(lambda estimator: estimator.fit(training), estimators)
            )
        for model in sorted(
            models, key=lambda model: round(model.summary.trainingCost, 6)
        ):
            if all(model.summary.clusterSizes):
                return model.transform(
                    profiles.withColumn("features", array_to_vector("vector"))
                ).drop("features")
    raise ArithmeticError(f"none of {n_init} starts gave {k} clusters")


def player_archetypes(plays: DataFrame, k: int = 4, n_init: int = 6) -> DataFrame:
    """Cluster player-seasons into ``k`` playing styles and compute each one's distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    clustered = _assign_archetypes(materialize(style_profiles(plays)), k, n_init)
    shares = [col("vector")[axis] for axis in range(len(STYLE_FLAGS))]
    centroids = clustered.groupBy("archetype").agg(
        array(*map(avg, shares)).alias("mean")
    )
    distance = sqrt(
        sum((share - col("mean")[axis]) ** 2 for axis, share in enumerate(shares))
    )
    with_centroids = clustered.join(broadcast(centroids), "archetype")
    return with_centroids.select(
        *PLAYER_SEASON_KEYS, "n_events", "archetype", distance.alias("distance")
    )
