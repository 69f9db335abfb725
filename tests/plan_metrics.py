"""Helpers for collecting runtime metrics from Spark physical plans."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def create_fixed_plan_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes its tasks wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def steps(df: DataFrame) -> Iterator[tuple[str, dict[str, int]]]:
    """Execute ``df`` and yield each physical plan node's name and metrics, from the root to the leaves.

    ``df`` must belong to a session from ``create_fixed_plan_session``, which disables adaptive query execution.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        yield node.nodeName(), {
            name: metric.value() for name, metric in as_java(node.metrics()).items()
        }
        stack.extend(as_java(node.children()))
