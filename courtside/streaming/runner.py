"""Helpers for starting streaming queries that write each micro-batch to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtside.session import default_settings

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for the result it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the result."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The query triggers every ``interval``, such as ``"1 minute"``. Without one it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session config when it starts.
    with default_settings(stream_df.sparkSession, _STATE_STORE_DEFAULTS):
        return writer.option("checkpointLocation", f"{target}/checkpoint").start()
