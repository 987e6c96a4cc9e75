"""Jobs over the landed message stream: decode, judge, gate, load, report.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame. Jobs with a write step also take an output folder
(a fresh one under the checkpoint root when none is given), write there, and
return the table as written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.operators import checks as chk
from tickgate.operators import gate
from tickgate.operators import history as hist
from tickgate.operators import messages as msg
from tickgate.operators import monitoring as mon
from tickgate.schemas import ACCEPTED_COLUMNS, BAR_FIELDS, POSITION_COLUMNS, PRICES
from tickgate.session import new_run_dir
from tickgate.sources import sinks, tables

RECORD_COLUMNS = ("topic_part", "msg_offset", "landing_batch") + BAR_FIELDS
REPORT_OUT = ("landing_batch", "check", "total_rows", "failed_rows", "passed", "message")


def records(spark: SparkSession, root: str, with_arrival: bool = False) -> DataFrame:
    """Decoded stream records, one per (topic_part, msg_offset)."""
    keep = POSITION_COLUMNS + (("arrived_at",) if with_arrival else ())
    return msg.decoded_records(tables.bar_messages(spark, root), keep)


def allowed_symbols(spark: SparkSession, root: str) -> DataFrame:
    return chk.require_nonempty(chk.allow_list(tables.tracked_symbols(spark, root)))


def kept(spark: SparkSession, root: str, with_arrival: bool = False) -> DataFrame:
    """Kept bars: decoded records with a symbol, one per (topic_part, msg_offset)."""
    return msg.drop_unkeyed(records(spark, root, with_arrival))


def received(spark: SparkSession, root: str) -> DataFrame:
    """Records received per landing batch, counted from the position columns only."""
    return gate.received_counts(tables.bar_messages(spark, root))


def judge(spark: SparkSession, root: str, kept_bars: DataFrame) -> DataFrame:
    return gate.batch_judgement(kept_bars, allowed_symbols(spark, root), received(spark, root))


def judgement(spark: SparkSession, root: str) -> DataFrame:
    return judge(spark, root, kept(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return records(spark, root).select(*RECORD_COLUMNS)


def drop_unkeyed(spark: SparkSession, root: str) -> DataFrame:
    return msg.drop_unkeyed(decode_messages(spark, root))


def dead_letter_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the records that are dropped before the checks to their own table, so that they can be examined and sent again."""
    out = f"{out_dir or new_run_dir(spark, 'dead-letters')}/dead_letters"
    sinks.write_batches(msg.dead_letters(tables.bar_messages(spark, root)), out)
    schema = "topic_part int, msg_offset long, arrived_at timestamp, value string, reason string, landing_batch long"
    return sinks.read_table(spark, out, schema).select("topic_part", "msg_offset", "landing_batch", "arrived_at", "value", "reason")


def allow_list(spark: SparkSession, root: str) -> DataFrame:
    return allowed_symbols(spark, root)


def suite_report(spark: SparkSession, root: str) -> DataFrame:
    return gate.suite_report(judgement(spark, root)).select(
        "landing_batch", "check_order", "check", "total_rows", "failed_rows", "passed", "message"
    )


def _report_for(bars: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Report rows of the named checks alone, per landing batch with kept bars."""
    checks = [check for check in chk.bar_checks() if check.name in names]
    counts = chk.count_checks(bars, checks, ["landing_batch"])
    return chk.report_rows(counts, checks, ["landing_batch"]).select(*REPORT_OUT)


def not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return _report_for(kept(spark, root), ("symbol_not_null", "date_not_null", "open_not_null", "close_not_null"))


def positive_price_check(spark: SparkSession, root: str) -> DataFrame:
    return _report_for(kept(spark, root), ("prices_positive",))


def high_low_check(spark: SparkSession, root: str) -> DataFrame:
    return _report_for(kept(spark, root), ("high_gte_low",))


def allow_list_check(spark: SparkSession, root: str) -> DataFrame:
    bars = chk.with_allow_flag(kept(spark, root), allowed_symbols(spark, root))
    return _report_for(bars, ("valid_symbols",))


def batch_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate.batch_gate(judgement(spark, root))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    return gate.batch_counts(judgement(spark, root))


def row_fate_totals(spark: SparkSession, root: str) -> DataFrame:
    return gate.row_fate_totals(batch_counts(spark, root))


def blocked_good_bars(spark: SparkSession, root: str) -> DataFrame:
    return gate.blocked_good_bars(judgement(spark, root))


def batch_symbol_averages(spark: SparkSession, root: str) -> DataFrame:
    return gate.symbol_averages(kept(spark, root), ["landing_batch"]).select(
        "landing_batch", "symbol", "rows", "avg_open", "avg_high", "avg_low", "avg_close"
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol averages of the highest loaded batch, computed over all landed batches at once."""
    bars = kept(spark, root)
    return gate.latest_snapshot(bars, judge(spark, root, bars))


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    bars = kept(spark, root)
    averages = gate.symbol_averages(bars, ["landing_batch"])
    return gate.snapshot_versions(averages, judge(spark, root, bars))


def snapshot_as_of(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The per-symbol averages as they stood after a landing batch, by default the last that the earlier run committed."""
    if as_of is None:
        done = tables.stream_checkpoints(spark, root).where(F.col("committed"))
        as_of = done.agg(F.max("landing_batch")).first()[0]
    bars = kept(spark, root).where(F.col("landing_batch") <= F.lit(as_of).cast("long"))
    latest = gate.latest_loaded_batch(judge(spark, root, bars))
    shown = gate.symbol_averages(bars.join(F.broadcast(latest), "landing_batch", "left_semi"), ["landing_batch"])
    return shown.select(
        "symbol", F.col("landing_batch").alias("from_batch"), "avg_open", "avg_high", "avg_low", "avg_close"
    )


def summary_checks(spark: SparkSession, root: str) -> DataFrame:
    averages = gate.symbol_averages(kept(spark, root), ["landing_batch"])
    return gate.summary_report(averages).select(
        "landing_batch", "check_order", "check", "total_rows", "failed_rows", "passed", "message"
    )


def quality_history_frame(spark: SparkSession, root: str, bars: DataFrame | None = None) -> DataFrame:
    """Ten history rows per judged batch, both suites, stamped with the run's clock."""
    bars = kept(spark, root) if bars is None else bars
    judged = judge(spark, root, bars)
    averages = gate.symbol_averages(bars, ["landing_batch"])
    return hist.quality_history(gate.suite_report(judged), gate.summary_report(averages))


def quality_history_publish(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the history partitioned by landing batch (a rerun replaces a batch's records) and read it back.

    The kept bars feed both the checks and the averages; they are persisted
    for the write so the messages are decoded once.
    """
    out = out_dir or new_run_dir(spark, "quality-history")
    bars = kept(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_batches(quality_history_frame(spark, root, bars), out)
    finally:
        bars.unpersist()
    return sinks.read_batches(spark, out).select(
        "landing_batch", "table_fqn", "case_fqn", "check", "status", "result", "timestamp_ms"
    )


def check_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return hist.check_pass_rates(quality_history_frame(spark, root))


def check_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return hist.check_failure_streaks(spark, gate.suite_report(judgement(spark, root)))


def check_catalogue_register(spark: SparkSession, root: str, sink_path: str | None = None) -> DataFrame:
    """Append the suite cases missing from the catalogue to the table at ``sink_path`` and return them."""
    path = sink_path or f"{new_run_dir(spark, 'catalogue')}/check_catalogue"
    return hist.register_missing(spark, tables.check_catalogue(spark, root), path).select(*hist.CATALOGUE_COLUMNS)


def gated_backfill_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Judge every landed batch, write the check reports, and write the bars of passing batches.

    Both tables are partitioned by landing batch and written with dynamic
    overwrite, so rerunning a batch replaces its rows. The kept bars and the
    judgement are persisted for the two writes, which run concurrently, and
    released afterwards.
    """
    out = out_dir or new_run_dir(spark, "backfill")
    bars = kept(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    judged = judge(spark, root, bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_load(bars, judged, out)
    finally:
        judged.unpersist()
        bars.unpersist()
    return sinks.read_batches(spark, f"{out}/accepted_bars").select(*ACCEPTED_COLUMNS)


def _write_load(bars: DataFrame, judged: DataFrame, out: str) -> None:
    """Write the check reports and the bars of passing batches, from persisted bars and their judgement."""
    report = gate.suite_report(judged)
    loaded = gate.gated_bars(bars, judged).select(*ACCEPTED_COLUMNS)
    sinks.run_concurrently(
        [
            lambda: sinks.write_batches(report, f"{out}/check_reports"),
            lambda: sinks.write_batches(loaded, f"{out}/accepted_bars"),
        ]
    )


def accepted_frame(spark: SparkSession, root: str, with_arrival: bool = False) -> DataFrame:
    """Bars of every loaded batch, without writing them."""
    bars = kept(spark, root, with_arrival)
    return gate.gated_bars(bars, judge(spark, root, bars))


def blocked_batch_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the bars of blocked batches, with reasons, to their own table and read it back."""
    out = out_dir or new_run_dir(spark, "quarantine")
    bars = kept(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantined = gate.quarantined_bars(bars, judge(spark, root, bars), allowed_symbols(spark, root))
        sinks.write_batches(quarantined, out)
    finally:
        bars.unpersist()
    return sinks.read_batches(spark, out).select(*ACCEPTED_COLUMNS, "batch_failed_checks", "own_violations")


def blocked_bar_recovery(spark: SparkSession, root: str, accepted_path: str | None = None) -> DataFrame:
    """Append the good bars of blocked batches that no loaded batch delivered to the accepted-bars table, and return them.

    Without ``accepted_path`` the accepted bars are loaded into a new table
    first, from the same decoded messages and judgement. The recovered bars are
    written on their own before they are appended, so the append does not read
    the table that it changes.
    """
    out = new_run_dir(spark, "recovery")
    bars = kept(spark, root, with_arrival=True).persist(StorageLevel.MEMORY_AND_DISK)
    judged = judge(spark, root, bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if accepted_path is None:
            _write_load(bars, judged, out)
            accepted_path = f"{out}/accepted_bars"
        quarantined = gate.quarantined_bars(bars, judged, allowed_symbols(spark, root))
        lost = gate.recoverable_bars(quarantined, sinks.read_batches(spark, accepted_path))
        lost.write.parquet(f"{out}/recovered")
    finally:
        judged.unpersist()
        bars.unpersist()
    recovered = spark.read.parquet(f"{out}/recovered")
    sinks.append_batches(recovered.select(*ACCEPTED_COLUMNS), accepted_path)
    return recovered.select("symbol", "bar_time", "landing_batch", "id", *PRICES, "candidates")


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    return mon.unknown_symbols(kept(spark, root, with_arrival=True), allowed_symbols(spark, root))


def symbol_violation_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return mon.symbol_violation_scorecard(msg.drop_unkeyed(records(spark, root)), allowed_symbols(spark, root))


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    return mon.arrival_lateness(msg.drop_unkeyed(records(spark, root, with_arrival=True)))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_lateness_quantiles(msg.drop_unkeyed(records(spark, root, with_arrival=True)))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return mon.bar_revisions(msg.drop_unkeyed(records(spark, root, with_arrival=True)))


def message_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return mon.message_duplicate_report(tables.bar_messages(spark, root))


def stream_partition_lag(spark: SparkSession, root: str) -> DataFrame:
    return mon.stream_partition_lag(tables.bar_messages(spark, root), tables.stream_checkpoints(spark, root))


def symbol_counts(spark: SparkSession, root: str) -> DataFrame:
    return mon.symbol_counts(msg.drop_unkeyed(records(spark, root)))


def approx_distinct_bars(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_distinct_bars(msg.drop_unkeyed(records(spark, root)))


def approx_heavy_symbols(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_heavy_symbols(msg.drop_unkeyed(records(spark, root)))


def resumed_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Accepted bars of every batch the stopped run had not committed, judged in batch mode."""
    done = tables.stream_checkpoints(spark, root).where(F.col("committed")).select("landing_batch").distinct()
    return accepted_frame(spark, root).join(done, "landing_batch", "left_anti").select(*ACCEPTED_COLUMNS)



STREAM_PARTITION_LAG_SQL = """WITH parts AS (
  SELECT topic_part FROM bar_messages UNION SELECT topic_part FROM stream_checkpoints),
av AS (SELECT topic_part, max(msg_offset) + 1 AS available FROM bar_messages GROUP BY 1),
cm AS (SELECT topic_part, max(end_offset) AS committed FROM stream_checkpoints WHERE committed GROUP BY 1)
SELECT p.topic_part, coalesce(av.available, 0) AS available, coalesce(cm.committed, 0) AS committed,
       greatest(coalesce(av.available, 0) - coalesce(cm.committed, 0), 0) AS lag
FROM parts p LEFT JOIN av USING (topic_part) LEFT JOIN cm USING (topic_part)"""
