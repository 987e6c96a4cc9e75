"""Batch readers for the landed tables.

Each reader selects only the columns the jobs use, so the Parquet scan
prunes everything else; filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "bar_messages": ("topic_part", "msg_offset", "landing_batch", "arrived_at", "value"),
    "stream_checkpoints": ("landing_batch", "topic_part", "end_offset", "committed", "written_at"),
    "quote_payloads": ("fetch_id", "requested_symbol", "fetched_at", "http_status", "body"),
    "tracked_symbols": ("symbol", "active", "exchange", "company", "added_at", "removed_at"),
    "loaded_bars": ("id", "symbol", "date", "open", "high", "low", "close", "loaded_at"),
    "check_catalogue": (
        "case_fqn",
        "suite_name",
        "table_fqn",
        "check_name",
        "display_name",
        "description",
        "created_ms",
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its known columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def bar_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_messages")


def stream_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_checkpoints")


def quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_payloads")


def tracked_symbols(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_symbols")


def loaded_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_bars")


def check_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "check_catalogue")
