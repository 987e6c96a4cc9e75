"""Jobs over the landed quote documents: ticker check, rejects accounting, bar messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickgate.operators import payloads as pl
from tickgate.session import new_run_dir
from tickgate.sources import tables

MESSAGE_COLUMNS = ("fetch_id", "symbol", "date", "open", "high", "low", "close", "id", "value")


def parsed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return pl.parse_payloads(pl.distinct_fetches(tables.quote_payloads(spark, root)))


def payload_symbol(spark: SparkSession, root: str) -> DataFrame:
    return pl.payload_symbol(parsed_payloads(spark, root))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    return pl.payload_rejects(parsed_payloads(spark, root))


def quote_payload_ingest(spark: SparkSession, root: str, out_dir: str | None = None, ids: str = "random") -> DataFrame:
    """Send one identified bar message per series entry of every distinct fetch, and count the rejects.

    Ids are drawn once, in the write, so the messages read back keep them.
    The same pass counts fetches, fetches that yielded no bars and entries
    with a missing or non-numeric price (an Observation on the documents,
    read once the write has finished), written as one row next to the
    messages.
    """
    out = out_dir or new_run_dir(spark, "payload-ingest")
    counts = Observation("payload_ingest")
    parsed = parsed_payloads(spark, root).observe(
        counts,
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.coalesce(F.size("series"), F.lit(0)) == 0).alias("fetches_without_bars"),
        F.sum(pl.bad_price_entries(F.col("series"))).cast("long").alias("bad_price_entries"),
    )
    messages = pl.bar_messages_from_payloads(parsed, ids).select(*MESSAGE_COLUMNS)
    messages.write.mode("overwrite").parquet(f"{out}/messages")
    spark.createDataFrame([counts.get]).write.mode("overwrite").parquet(f"{out}/ingest_counts")
    return spark.read.parquet(f"{out}/messages").select(*MESSAGE_COLUMNS)


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return pl.daily_volume(pl.parse_payloads(tables.quote_payloads(spark, root)))


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    return pl.daily_vwap(pl.parse_payloads(tables.quote_payloads(spark, root)))
