"""Streams over whole landing batches that remember earlier ones: first bars, late bars, hours, latest bars, counts.

What a stream has to remember lies in its own tables, keyed by landing batch.
Deduplication follows a watermark on the bar time: for a landing batch, the
greatest bar time of all earlier batches minus two hours. A row below it is
late. So a bar can only repeat one that an earlier batch gave at or after the
watermark, and only the writes that hold such bars are read again.

A batch that gets more files after later ones were taken changes what was
first and what was late in those, so they are taken again with it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgate.functions.columns import bar_time, epoch_micros_ntz
from tickgate.functions.sequence import max_before
from tickgate.operators import bars as br
from tickgate.operators import messages as msg
from tickgate.schemas import MESSAGE_SCHEMA, PRICES
from tickgate.sources import handover, sinks
from tickgate.streaming.gated import start_handler

WATERMARK_DELAY_MICROS = 2 * 3600 * 1_000_000
ORDER_COLUMNS = ("landing_batch", "arrived_at", "topic_part", "msg_offset")

PRICES_DDL = "open float, high float, low float, close float"
FIRST_SCHEMA = f"symbol string, bar_time timestamp_ntz, id string, {PRICES_DDL}, landing_batch long"
LATE_SCHEMA = (
    "topic_part int, msg_offset long, symbol string, bar_time timestamp_ntz, watermark timestamp_ntz, "
    "lateness interval day to second, landing_batch long"
)
HOURS_SCHEMA = (
    "symbol string, hour_start timestamp_ntz, first_bar timestamp_ntz, last_bar timestamp_ntz, "
    f"{PRICES_DDL}, bars long, landing_batch long"
)
PROGRESS_SCHEMA = "landing_batch long, newest long, written_ms long"
SYMBOL_COUNT_SCHEMA = "symbol string, bars long, landing_batch long"
LATEST_SCHEMA = f"symbol string, bar_time timestamp_ntz, arrived_at timestamp, topic_part int, msg_offset long, id string, {PRICES_DDL}, landing_batch long"


def timed_bars(accepted: DataFrame) -> DataFrame:
    """Accepted rows that have a bar time."""
    return accepted.withColumn("bar_time", bar_time("date")).where(F.col("bar_time").isNotNull())


def watermarks(newest: DataFrame, seen: int | None) -> DataFrame:
    """The watermark of each landing batch from the newest bar time of each; ``seen`` is that of all before them (microseconds)."""
    before = max_before(newest, "landing_batch", "newest", "before")
    mark = F.greatest("before", F.lit(seen).cast("long")) - WATERMARK_DELAY_MICROS
    return before.select("landing_batch", mark.alias("mark"))


def first_bars(on_time: DataFrame) -> DataFrame:
    """The first row of each symbol and bar time by landing batch, arrival and stream position."""
    kept = F.struct("id", *PRICES, "landing_batch")
    first = on_time.groupBy("symbol", "bar_time").agg(F.min_by(kept, F.struct(*ORDER_COLUMNS)).alias("first"))
    return first.select("symbol", "bar_time", "first.*")


def hours_of(bars: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Open, high, low, close and number of bars per symbol and hour; hours of single batches can be merged by it again."""
    return bars.groupBy("symbol", "hour_start", *group).agg(
        F.min("first_bar").alias("first_bar"),
        F.max("last_bar").alias("last_bar"),
        F.min_by("open", "first_bar").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_bar").alias("close"),
        F.sum("bars").alias("bars"),
    )


class BarStream:
    """``foreachBatch`` handler that sorts accepted bars into first and late ones, and sums the first ones up by hour.

    ``accepted`` is the table whose completion records the stream carries. The
    results lie under ``root`` in ``first``, ``late`` and ``hours``, keyed by
    landing batch. ``progress`` names the write that counts for each batch.
    """

    def __init__(self, accepted: str, schema: T.StructType, root: str):
        self.accepted = accepted
        self.schema = schema
        self.root = root

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        start = records.agg(F.min("landing_batch")).first()[0]
        if start is None:
            return
        progress = taken_batches(spark, self.root).persist()
        last = progress.agg(F.max("landing_batch")).first()[0]
        if last is not None and start <= last:
            records = records.unionByName(handover.earlier_records(spark, self.accepted, start, last))
        records = handover.latest_records(records).persist()
        before = progress.where(F.col("landing_batch") < start)
        seen = before.agg(F.max("newest")).first()[0]
        recent = before.where(F.col("newest") >= (seen or 0) - WATERMARK_DELAY_MICROS)
        rows = timed_bars(handover.read_completed(records, self.accepted, self.schema))
        rows = rows.withColumn("t", epoch_micros_ntz("bar_time")).persist()
        newest = rows.groupBy("landing_batch").agg(F.max("t").alias("newest")).persist()
        clock = int(time.time() * 1000)
        try:
            self._write(spark, rows, watermarks(newest, seen), recent, clock)
            log_taken(records.join(newest, "landing_batch", "left"), self.root, clock)
        finally:
            for table in (newest, rows, records, progress):
                table.unpersist()

    def _write(self, spark: SparkSession, rows: DataFrame, marks: DataFrame, recent: DataFrame, clock: int) -> None:
        marked = rows.join(F.broadcast(marks), "landing_batch")
        is_late = F.coalesce(F.col("t") < F.col("mark"), F.lit(False))
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        late = (
            marked.where(is_late)
            .withColumn("watermark", F.timestamp_add("MICROSECOND", F.col("mark"), epoch))
            .withColumn("lateness", F.col("watermark") - F.col("bar_time"))
        )
        first = first_bars(marked.where(~is_late))
        writes = [row[0] for row in recent.select("written_ms").distinct().collect()]
        if writes:
            known = sinks.current_rows(spark, f"{self.root}/first", FIRST_SCHEMA, recent, writes)
            first = first.join(known.select("symbol", "bar_time"), ["symbol", "bar_time"], "left_anti")
        first = first.persist()
        single = first.select("*", br.hour_start(F.col("bar_time")).alias("hour_start"), F.col("bar_time").alias("first_bar"), F.col("bar_time").alias("last_bar"), F.lit(1).alias("bars"))
        tables = {"first": (first, FIRST_SCHEMA), "late": (late, LATE_SCHEMA), "hours": (hours_of(single, ("landing_batch",)), HOURS_SCHEMA)}
        try:
            for name, (table, schema) in tables.items():
                sinks.append_version(table, f"{self.root}/{name}", schema, clock)
        finally:
            first.unpersist()


def taken_batches(spark: SparkSession, root: str) -> DataFrame:
    """When each landing batch was taken last, and its newest bar time."""
    return sinks.latest_records(sinks.read_table(spark, f"{root}/progress", PROGRESS_SCHEMA), "landing_batch", "written_ms")


def log_taken(batches: DataFrame, root: str, clock: int) -> None:
    """Mark landing batches as done, which makes the rows written for them count."""
    taken = batches.withColumn("written_ms", F.lit(clock).cast("long")).select(*sinks.columns_of(PROGRESS_SCHEMA))
    taken.coalesce(1).write.mode("append").parquet(f"{root}/progress")


def _results(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return sinks.current_rows(spark, f"{root}/{name}", schema, taken_batches(spark, root))


class BatchSummaries:
    """``foreachBatch`` handler that keeps a summary of each whole landing batch, to be merged when read."""

    def __init__(self, source: str, source_schema: T.StructType, root: str, name: str, out_schema: str, summary: Callable[[DataFrame], DataFrame]):
        self.source = source
        self.source_schema = source_schema
        self.root = root
        self.name = name
        self.out_schema = out_schema
        self.summary = summary

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        records, clock = handover.latest_records(records), int(time.time() * 1000)
        rows = handover.read_completed(records, self.source, self.source_schema)
        sinks.append_version(self.summary(rows), f"{self.root}/{self.name}", self.out_schema, clock)
        log_taken(records.withColumn("newest", F.lit(None).cast("long")), self.root, clock)


def batch_symbol_counts(messages: DataFrame) -> DataFrame:
    """Kept bars per symbol and landing batch."""
    return msg.kept_bars(messages).groupBy("landing_batch", "symbol").agg(F.count(F.lit(1)).alias("bars"))


def batch_latest_bars(accepted: DataFrame) -> DataFrame:
    """The newest bar of each symbol in each landing batch; of its versions, the last to arrive."""
    return latest_bars(timed_bars(accepted), ("landing_batch",))


def latest_bars(bars: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """The newest bar of each symbol; of its versions, the last to arrive."""
    kept = F.struct("bar_time", *ORDER_COLUMNS, "id", *PRICES)
    latest = bars.groupBy("symbol", *group).agg(F.max_by(kept, F.struct("bar_time", *ORDER_COLUMNS)).alias("latest"))
    return latest.select("symbol", "latest.*")


def _follow(spark: SparkSession, table: str, handler, checkpoint: str, batches_per_trigger: int | None) -> None:
    """Hand a table's completion records to a handler until none is left."""
    start_handler(handover.completed_batches(spark, table, batches_per_trigger), handler, checkpoint).awaitTermination()


def run_bar_stream(spark: SparkSession, accepted: str, schema: T.StructType, root: str, batches_per_trigger: int | None = None) -> None:
    """Take all new completed batches of the accepted bars; read the results with the functions below."""
    _follow(spark, accepted, BarStream(accepted, schema, root), f"{root}/_checkpoint", batches_per_trigger)


def deduplicated_bars(spark: SparkSession, root: str) -> DataFrame:
    return _results(spark, root, "first", FIRST_SCHEMA)


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    return _results(spark, root, "late", LATE_SCHEMA)


def hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    return hours_of(_results(spark, root, "hours", HOURS_SCHEMA))


def run_symbol_counts(spark: SparkSession, landing: str, root: str, batches_per_trigger: int | None = None) -> DataFrame:
    """Kept bars per symbol over all completed batches of the message stream, and the last batch with one of them."""
    handler = BatchSummaries(landing, MESSAGE_SCHEMA, root, "counts", SYMBOL_COUNT_SCHEMA, batch_symbol_counts)
    _follow(spark, landing, handler, f"{root}/_checkpoint", batches_per_trigger)
    counts = _results(spark, root, "counts", SYMBOL_COUNT_SCHEMA)
    return counts.groupBy("symbol").agg(F.sum("bars").alias("bars"), F.max("landing_batch").alias("last_batch"))


def run_latest_bars(spark: SparkSession, accepted: str, schema: T.StructType, root: str, batches_per_trigger: int | None = None) -> DataFrame:
    """The newest accepted bar of every symbol over all completed batches."""
    handler = BatchSummaries(accepted, schema, root, "latest", LATEST_SCHEMA, batch_latest_bars)
    _follow(spark, accepted, handler, f"{root}/_checkpoint", batches_per_trigger)
    return latest_bars(_results(spark, root, "latest", LATEST_SCHEMA))
