"""The gated stream: judge each landing batch whole, then write its bars, averages and verdict.

The stream reads completion records (``sources.handover``), so a landing batch
is judged once all its files are there, and judged again when it gets more.
Everything is keyed by landing batch. The tables only grow, and of each batch
the rows of its latest judgement count:

- accepted bars: the bars of loaded batches; a batch that turns bad is taken back.
  Completion records hand them over to further streams;
- snapshots: the per-symbol averages of every loaded batch. The current ones are
  those of the highest loaded batch, so a late batch never hides a newer one;
- quarantine (optional): the bars of blocked batches with the reasons;
- judgements: one appended row per judged batch, written last. It marks the
  batch as done; counts, check reports and quality history are read from it.

So the tables depend on what has landed only, not on the number of files, the
order of arrival, the grouping into micro-batches, or restarts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickgate.operators import checks as chk
from tickgate.operators import gate
from tickgate.operators import history as hist
from tickgate.operators import messages as msg
from tickgate.schemas import BAR_DDL, MESSAGE_SCHEMA, POSITION_COLUMNS
from tickgate.sources import handover, sinks

STORED_SCHEMA = f"topic_part int, msg_offset long, arrived_at timestamp, {BAR_DDL}, landing_batch long"
AVERAGES_SCHEMA = "symbol string, avg_open double, avg_high double, avg_low double, avg_close double, landing_batch long"
QUARANTINE_SCHEMA = f"{STORED_SCHEMA}, batch_failed_checks array<string>, own_violations array<string>"


def _counts(names: Iterable[str]) -> str:
    return ", ".join(f"{chk.failed_col(name)}: long" for name in names)


JUDGEMENT_SCHEMA = (
    "landing_batch long, received long, kept long, bad_bars long, "
    + _counts(chk.BAR_CHECK_NAMES).replace(":", "")
    + ", outcome string, failed_checks array<string>, "
    + f"averages struct<total_rows: long, {_counts(chk.SUMMARY_CHECK_NAMES)}>, judged_ms long"
)


@dataclass(frozen=True)
class GatedPaths:
    """Where the gated stream keeps its tables."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted_bars"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/stock_analytics"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantined_bars"

    @property
    def judgements(self) -> str:
        return f"{self.root}/judgements"

    @property
    def streams(self) -> str:
        return f"{self.root}/live_streams"

    @property
    def catalogue(self) -> str:
        return f"{self.root}/check_catalogue"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def judgements(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    """The latest judgement of every landing batch judged so far."""
    return sinks.latest_records(sinks.read_table(spark, paths.judgements, JUDGEMENT_SCHEMA), "landing_batch", "judged_ms")


def _current(spark: SparkSession, paths: GatedPaths, path: str, schema: str) -> DataFrame:
    log = judgements(spark, paths).withColumnRenamed("judged_ms", "written_ms")
    return sinks.current_rows(spark, path, schema, log)


def accepted_bars(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    return _current(spark, paths, paths.accepted, STORED_SCHEMA)


def quarantined_bars(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    return _current(spark, paths, paths.quarantine, QUARANTINE_SCHEMA)


def snapshot(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    """Per-symbol averages of the highest loaded landing batch."""
    judged = judgements(spark, paths).withColumnRenamed("judged_ms", "written_ms")
    highest = judged.join(F.broadcast(gate.latest_loaded_batch(judged)), "landing_batch", "left_semi")
    return sinks.current_rows(spark, paths.snapshots, AVERAGES_SCHEMA, highest).drop("landing_batch")


def batch_monitor(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    """Counts and outcome of every judged batch."""
    judged = judgements(spark, paths)
    return gate.batch_counts(judged, ["landing_batch", "outcome"])


def quality_history(spark: SparkSession, paths: GatedPaths) -> DataFrame:
    """Ten results for every judged batch with kept bars: seven on its bars, three on its averages."""
    judged = judgements(spark, paths)
    key = ["landing_batch", "judged_ms"]
    averages = judged.where("averages is not null").select(*key, "averages.*")
    summary = chk.report_rows(averages, chk.summary_checks_list(), key)
    return hist.quality_history(gate.suite_report(judged, key), summary, F.col("judged_ms"))


class LiveNumbering:
    """Numbers the micro-batches of live sources, so that no two streams into the same tables share a number.

    A stream counts on from the highest number there was when it was first
    seen. Its first number is kept in a table under its id, which lasts as
    long as its checkpoint.
    """

    SCHEMA = "stream string, first_batch long"

    def __init__(self, path: str):
        self.path = path
        self.known: dict[str, int] = {}

    def first_batch(self, spark: SparkSession, judged: DataFrame) -> int:
        """The number of the running stream's first micro-batch."""
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if stream not in self.known:
            row = sinks.read_table(spark, self.path, self.SCHEMA).where(F.col("stream") == stream).first()
            if row is None:
                highest = judged.agg(F.max("landing_batch")).first()[0]
                row = {"first_batch": 0 if highest is None else highest + 1}
                spark.createDataFrame([(stream, row["first_batch"])], self.SCHEMA).write.mode("append").parquet(self.path)
            self.known[stream] = row["first_batch"]
        return self.known[stream]


class GatedBatchWriter:
    """``foreachBatch`` handler for the gated stream.

    ``landing`` names the table whose completion records the stream carries.
    Without it, a micro-batch holds the messages themselves, as from a live
    source, and is a landing batch of its own. A stream that starts again
    without its checkpoint gets new numbers and replaces nothing.

    ``database`` receives accepted bars and the current averages as well.
    """

    def __init__(
        self,
        allow: DataFrame,
        paths: GatedPaths,
        landing: str | None = None,
        quarantine: bool = False,
        database: sinks.Database | None = None,
    ):
        self.allow = allow
        self.paths = paths
        self.landing = landing
        self.quarantine = quarantine
        self.database = database
        self.numbering = LiveNumbering(paths.streams)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.landing:
            messages = handover.read_completed(handover.latest_records(batch), self.landing, MESSAGE_SCHEMA)
        else:
            number = self.numbering.first_batch(spark, judgements(spark, self.paths)) + batch_id
            messages = batch.withColumn("landing_batch", F.lit(number).cast("long"))
        records = msg.decoded_records(messages, POSITION_COLUMNS + ("arrived_at",)).persist(StorageLevel.MEMORY_AND_DISK)
        averages = gate.symbol_averages(msg.drop_unkeyed(records), ["landing_batch"]).persist()
        clock = int(time.time() * 1000)
        judged = self._judgement(records, averages, clock).persist()
        try:
            if judged.count():
                self._write(records, averages, judged, clock)
        finally:
            for table in (judged, averages, records):
                table.unpersist()

    def _judgement(self, records: DataFrame, averages: DataFrame, clock: int) -> DataFrame:
        counts = chk.count_checks(averages, chk.summary_checks_list(), ["landing_batch"])
        nested = F.struct(*[name for name in counts.columns if name != "landing_batch"]).alias("averages")
        return (
            gate.judge_records(records, self.allow)
            .join(counts.select("landing_batch", nested), "landing_batch", "left")
            .withColumn("judged_ms", F.lit(clock).cast("long"))
        )

    def _write(self, records: DataFrame, averages: DataFrame, judged: DataFrame, clock: int) -> None:
        """All tables at once, then the judgements, which mark the batches as done and make their rows count."""
        spark, kept = judged.sparkSession, msg.drop_unkeyed(records)
        tables = [
            (gate.gated_bars(kept, judged), self.paths.accepted, STORED_SCHEMA),
            (gate.gated_bars(averages, judged), self.paths.snapshots, AVERAGES_SCHEMA),
        ]
        if self.quarantine:
            tables.append((gate.quarantined_bars(kept, judged, self.allow), self.paths.quarantine, QUARANTINE_SCHEMA))
        sinks.run_concurrently([partial(sinks.append_version, *table, clock) for table in tables])
        if self.database:
            batches = [row[0] for row in judged.select("landing_batch").collect()]
            self.database.append_missing(gate.gated_bars(kept, judged), "stocks", batches)
        handover.complete_together(judged, self.paths.accepted, sinks.version_folder(clock))
        judged.select(*sinks.columns_of(JUDGEMENT_SCHEMA)).coalesce(1).write.mode("append").parquet(self.paths.judgements)
        if self.database:
            self.database.replace(snapshot(spark, self.paths), "stock_analytics")


def start_handler(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hand the micro-batches of a stream to ``handler``, by default until none is left.

    Shuffles are sized to the session's cores, as a micro-batch is small.
    """
    spark = stream.sparkSession
    setting = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(max(1, min(int(previous), spark.sparkContext.defaultParallelism))))
    try:
        writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(setting, previous)


def start_gated_stream(
    messages: DataFrame,
    allow: DataFrame,
    paths: GatedPaths,
    landing: str | None = None,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Start the gated stream over ``messages``: completion records of ``landing``, or messages of a live source.

    By default it takes everything available and ends; with a ``trigger`` such
    as ``{"processingTime": "10 seconds"}`` it runs until it is stopped. Either
    way it resumes from its checkpoint. ``options`` go to :class:`GatedBatchWriter`.
    """
    return start_handler(messages, GatedBatchWriter(allow.persist(), paths, landing, **options), paths.checkpoint, trigger)


def run_gated_stream(
    spark: SparkSession, landing: str, allow: DataFrame, paths: GatedPaths, batches_per_trigger: int | None = 1, **options
) -> None:
    """Judge all completed batches of a landing table that have not been judged yet, in order."""
    records = handover.completed_batches(spark, landing, batches_per_trigger)
    start_gated_stream(records, allow, paths, landing, **options).awaitTermination()


def resume_gated_stream(
    spark: SparkSession, landing: str, checkpoints: DataFrame, allow: DataFrame, paths: GatedPaths, batches_per_trigger: int | None = None
) -> None:
    """Go on where another run stopped: judge the completed batches that its offsets log doesn't show as committed."""
    done = checkpoints.where("committed").select("landing_batch").distinct()
    pending = handover.completed_batches(spark, landing, batches_per_trigger).join(F.broadcast(done), "landing_batch", "left_anti")
    start_gated_stream(pending, allow, paths, landing).awaitTermination()


def register_cases(spark: SparkSession, catalogue: DataFrame, paths: GatedPaths) -> None:
    """Append the suite cases that neither ``catalogue`` nor the stream's own catalogue table has, before any result."""
    hist.register_missing(spark, catalogue, paths.catalogue)
