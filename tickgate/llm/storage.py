"""Intermediate tables kept in the shared checkpoint folder, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.session import new_run_dir


def saved(table: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and continue from the written copy."""
    spark = table.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """The saved table marked for broadcast if it has at most `rows` rows; else unmarked, for an ordinary shuffle join."""
    return F.broadcast(table) if table.count() <= rows else table
