"""Size thresholds for choosing between a plain query plan and a split one. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows from one game, season or network processed by a single task.
MAX_GROUP_ROWS = Limit("spark.courtside.maxGroupRows", 2_000_000)

# Target number of rows sorted in one task, across many whole groups.
ROWS_PER_TASK = Limit("spark.courtside.rowsPerTask", 250_000)

# Maximum number of rows in a broadcast key table; larger tables use a shuffle join.
MAX_BROADCAST_ROWS = Limit("spark.courtside.maxBroadcastRows", 1_000_000)
