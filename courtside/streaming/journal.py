"""A journal of a stream's input rows, used to recompute results that late data can change arbitrarily."""

from pyspark.sql import DataFrame

from courtside.sinks.table import StoredTable

_BATCHES_PER_COMPACTION = 50


class Journal:
    """An append-only log stored by game. A retried batch is appended again, so readers must deduplicate."""

    def __init__(self, stream_df: DataFrame, target: str):
        self._table = StoredTable.by_game(stream_df, f"{target}/journal", "seq")

    def with_earlier_rows(self, batch_df: DataFrame) -> DataFrame:
        """Union a batch with all journaled rows for its games."""
        return batch_df.unionByName(
            self._table.read_for_update(batch_df.select("game_key"))
        )

    def record(self, batch_df: DataFrame, batch_id: int, shuffle: bool = True) -> None:
        """Append a batch. Pass ``shuffle=False`` if the rows of a game tend to arrive together."""
        self._table.append(
            batch_df, compact=batch_id % _BATCHES_PER_COMPACTION == 0, shuffle=shuffle
        )
