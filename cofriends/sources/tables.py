"""Loading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRIEND_LINES = "friend_lines"
FRIEND_LISTS = "friend_lists"
ROSTERS = "rosters"
PAIR_REQUESTS = "pair_requests"
SAVED_INDEX_LINES = "saved_index_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
