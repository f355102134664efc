"""Folders that the driver and all executors share, for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cofriends.session import checkpoint_dir


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that does not exist yet, below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back, so lost executors cost no recomputation."""
    path = new_shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
