"""Reader for the corpus tables, stored as ``<data_dir>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table such as ``documents``, ``benchmark`` or ``pages``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
