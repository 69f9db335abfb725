from courtside.llm.linking import link_buckets
from courtside.storage import materialize
from tests.rows import values


def test_links_multiple_clusters_in_one_bucket_via_representatives(spark):
    members_df = spark.range(3000).selectExpr(
        "0 AS bucket", "id AS node", "0 AS rank", "struct(id) AS traits"
    )
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("hub % 3 = node % 3")

    def is_same_cluster(left, right):
        return left["id"] % 3 == right["id"] % 3

    roots_df = link_buckets(
        materialize(members_df), is_same_cluster, verify_pairs, materialize
    )
    assert values(roots_df, "node", "root") == [
        (node, node % 3) for node in range(3, 3000)
    ]
    assert sum(pair_counts) < 3000
