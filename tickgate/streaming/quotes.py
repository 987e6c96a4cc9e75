"""From quote documents to accepted bars, as two running streams.

The first stream takes landed documents apart and sends one message per bar.
The second collects the messages of each fetch until all its bars are there,
judges the fetch whole, and keeps the bars of those that pass. Which fetches
pass depends on the documents alone, not on the order in which they or their
messages arrive, nor on restarts.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgate.operators import gate
from tickgate.operators import messages as msg
from tickgate.operators import payloads as pl
from tickgate.schemas import BAR_DDL
from tickgate.sources import sinks
from tickgate.sources.channels import MessageFolder, Topic
from tickgate.streaming.gated import LiveNumbering

# Functions here run in Python workers; ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BARS_SCHEMA = f"fetch_id long, {BAR_DDL}, landing_batch long"
AVERAGES_SCHEMA = "fetch_id long, symbol string, avg_open double, avg_high double, avg_low double, avg_close double, landing_batch long"
JUDGEMENT_SCHEMA = "fetch_id long, received long, kept long, outcome string, failed_checks array<string>, landing_batch long, judged_ms long"


@dataclass(frozen=True)
class QuotePaths:
    """Where the two streams keep their tables."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted_bars"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/stock_analytics"

    @property
    def judgements(self) -> str:
        return f"{self.root}/judgements"

    @property
    def streams(self) -> str:
        return f"{self.root}/live_streams"


def fetch_messages(payloads: DataFrame) -> DataFrame:
    """One message per bar of each distinct fetch; its key names the fetch and how many bars that has."""
    parsed = pl.parse_payloads(payloads.dropDuplicates(["fetch_id"])).withColumn("fetch_bars", F.size("series"))
    bars = pl.bar_messages_from_payloads(parsed, keep=("fetch_bars",))
    return bars.select(F.concat_ws(":", "fetch_id", "fetch_bars").alias("key"), "value")


def _once_complete(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold back a fetch's messages until all its bars are there, then let them pass, once.

    A message sent again after a failure counts once, by the time of its bar.
    The state then only remembers that the fetch is done.
    """
    fetch_id, bars = map(int, key[0].split(":"))
    done, held = state.get if state.exists else (False, "")
    if done:
        return
    values = {json.loads(value)["date"]: value for value in held.split("\n") if value}
    for frame in frames:
        for value in frame["value"]:
            values.setdefault(json.loads(value)["date"], value)
    if len(values) < bars:
        state.update((False, "\n".join(values.values())))
        return
    state.update((True, ""))
    yield pd.DataFrame({"fetch_id": fetch_id, "value": list(values.values())})


def whole_fetches(messages: DataFrame) -> DataFrame:
    """The messages of fetches that are complete, each with its fetch_id."""
    return messages.groupBy("key").applyInPandasWithState(
        _once_complete, "fetch_id long, value string", "done boolean, held string", "append", GroupStateTimeout.NoTimeout
    )


class FetchGate:
    """``foreachBatch`` handler that judges whole fetches and keeps the bars of those without a failed check."""

    def __init__(self, allow: DataFrame, paths: QuotePaths, database: sinks.Database | None = None):
        self.allow = allow
        self.paths = paths
        self.database = database
        self.numbering = LiveNumbering(paths.streams)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        before = sinks.read_table(spark, self.paths.judgements, JUDGEMENT_SCHEMA)
        first = self.numbering.first_batch(spark, before)
        number = F.lit(first + batch_id).cast("long").alias("landing_batch")
        if first:
            # Another stream filled these tables before and may have judged some of the fetches.
            judged_before = before.where(F.col("landing_batch") < first).select("fetch_id")
            messages = messages.join(judged_before, "fetch_id", "left_anti")
        records = msg.decode_messages(messages, ("fetch_id",)).persist()
        judged = gate.judge_records(records, self.allow, ["fetch_id"]).persist()
        bars = gate.gated_bars(msg.drop_unkeyed(records), judged, ["fetch_id"]).select("*", number).persist()
        try:
            last = bars.agg(F.max("fetch_id")).first()[0]
            averages = gate.symbol_averages(bars.where(F.col("fetch_id") == last), ["landing_batch", "fetch_id"])
            for table, path, schema in ((bars, self.paths.accepted, BARS_SCHEMA), (averages, self.paths.snapshots, AVERAGES_SCHEMA)):
                sinks.replace_batch(table if last is not None else None, path, first + batch_id, spark, schema)
            if self.database:
                self.database.append_missing(bars, "stocks", [first + batch_id], ["fetch_id", "date"])
            clock = F.lit(int(time.time() * 1000)).cast("long").alias("judged_ms")
            log = judged.select("*", number, clock).select(*sinks.columns_of(JUDGEMENT_SCHEMA))
            log.coalesce(1).write.mode("append").parquet(self.paths.judgements)
            if self.database:
                self.database.replace(snapshot(spark, self.paths), "stock_analytics")
        finally:
            for table in (bars, judged, records):
                table.unpersist()


def accepted_bars(spark: SparkSession, paths: QuotePaths) -> DataFrame:
    """The bars of all loaded fetches."""
    return sinks.read_table(spark, paths.accepted, BARS_SCHEMA).drop("landing_batch")


def snapshot(spark: SparkSession, paths: QuotePaths) -> DataFrame:
    """Per-symbol averages of the loaded fetch with the highest number."""
    averages = sinks.read_table(spark, paths.snapshots, AVERAGES_SCHEMA)
    last = averages.agg(F.max("fetch_id")).first()[0]
    return averages.where(F.col("fetch_id") == last).drop("landing_batch", "fetch_id")


def start_sending(payloads: DataFrame, channel: MessageFolder | Topic, paths: QuotePaths, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream from documents to messages. Without a trigger it ends with the documents there are."""
    writer = channel.write(fetch_messages(payloads)).option("checkpointLocation", f"{paths.root}/_sending")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_judging(
    spark: SparkSession,
    channel: MessageFolder | Topic,
    allow: DataFrame,
    paths: QuotePaths,
    trigger: dict | None = None,
    database: sinks.Database | None = None,
) -> StreamingQuery:
    """Start the stream from messages to accepted bars. Without a trigger it ends with the messages there are."""
    writer = whole_fetches(channel.read(spark)).writeStream.foreachBatch(FetchGate(allow.persist(), paths, database))
    return writer.option("checkpointLocation", f"{paths.root}/_judging").trigger(**(trigger or {"availableNow": True})).start()


def load_quotes(spark: SparkSession, payloads: DataFrame, allow: DataFrame, paths: QuotePaths) -> DataFrame:
    """Take all documents that have landed through both streams, by way of a message folder."""
    channel = MessageFolder(paths.messages)
    start_sending(payloads, channel, paths).awaitTermination()
    start_judging(spark, channel, allow, paths).awaitTermination()
    return accepted_bars(spark, paths)
