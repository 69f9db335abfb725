"""Connected components via large-star/small-star (Kiveris et al., 2014), in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from courtside.scaling.salting import SALTS, join_salted, add_salt, collect_salts
from courtside.storage import materialize

_LINKS_PER_TASK = 1_000_000


def _is_star_forest(edges: DataFrame, group_keys: list[str], n_tasks: int) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.select(
        *group_keys, posexplode(array("node", "root")).alias("end", "node")
    )
    degrees = endpoints.groupBy(*group_keys, "node").agg(
        count("*").alias("links"), F.min("end").alias("lowest_end")
    )
    return (
        degrees.filter((col("lowest_end") == 0) & (col("links") > 1))
        .coalesce(n_tasks)
        .count()
        == 0
    )


def _contract_links(edges: DataFrame, group_keys: list[str], n_tasks: int) -> DataFrame:
    """Run a large-star step followed by a small-star step, redirecting edges to the smallest neighbour.

    Both joins are salted because a single high-degree node may account for most edges.
    """
    edges = add_salt(edges, ["node"])
    endpoints = edges.select(
        *group_keys, col("node").alias("root"), col("root").alias("least")
    )
    endpoints = endpoints.unionByName(edges.drop("node"), allowMissingColumns=True)
    grandparents = endpoints.groupBy(*group_keys, "root").agg(
        F.min("least").alias("least"), collect_salts()
    )
    grandparents = grandparents.dropna(subset=["least", SALTS]).coalesce(n_tasks)
    large_star = join_salted(
        edges, grandparents, [*group_keys, "root"], "left", "merge"
    ).coalesce(n_tasks)
    large_star = add_salt(
        large_star.select(*group_keys, "node", coalesce("least", "root").alias("root")),
        ["root"],
    )
    min_roots = (
        large_star.groupBy(*group_keys, "node")
        .agg(F.min("root").alias("least"), collect_salts())
        .coalesce(n_tasks)
    )
    small_star = join_salted(
        large_star, min_roots, [*group_keys, "node"], hint="merge"
    ).coalesce(n_tasks)
    small_star = small_star.select(
        *group_keys,
        explode(array("node", "root")).alias("node"),
        col("least").alias("root"),
    )
    return small_star.filter(col("node") != col("root")).distinct().coalesce(n_tasks)


def connected_components(
    edges: DataFrame, group_keys: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its component, ``root``. Roots have no row of their own.

    Node IDs are local to each ``group_keys`` group. Every iteration runs the same salted shuffle joins,
    with one task per million edges and at least one per core.
    """
    group_keys = list(group_keys)
    directed_edges = edges.select(
        *group_keys, greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    stars = materialize(directed_edges.filter(col("node") != col("root")).distinct())
    n_tasks = max(
        stars.count() // _LINKS_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        if _is_star_forest(stars, group_keys, n_tasks):
            return stars
        stars = materialize(_contract_links(stars, group_keys, n_tasks))
