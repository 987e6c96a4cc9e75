"""The all-or-nothing batch gate and everything derived from one judgement pass.

``batch_judgement`` reads decoded records once and, in a single grouped
aggregation, counts records received, bars kept, each check's failures and
bars with any violation. The gate outcome, the check report, the batch
counts and the loaded bars all follow from that one batch-level table, which
holds one row per landing batch and is joined back to bars by broadcast
when adaptive execution sees it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.columns import bar_time, non_empty_array, rounded_averages
from tickgate.functions.sequence import next_in_order
from tickgate.operators.checks import (
    BAR_CHECK_NAMES,
    bar_checks,
    count_checks,
    failed_col,
    own_violations,
    report_rows,
    summary_report_of,
    with_allow_flag,
    with_violation_flags,
)
from tickgate.schemas import PRICES

LOADED, BLOCKED, SKIPPED = "loaded", "blocked", "skipped"
BATCH = ("landing_batch",)


def received_counts(records: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    """Distinct stream records per batch, from the position columns alone (no decoding)."""
    positions = records.select(*group_cols, "topic_part", "msg_offset").distinct()
    return positions.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("received"))


def batch_judgement(
    kept: DataFrame, allow: DataFrame, received: DataFrame, group_cols: Sequence[str] = BATCH
) -> DataFrame:
    """Per landing batch: received, kept, failures per check, bad bars, outcome and failed checks.

    ``kept`` are the kept bars (landed copies removed); ``received`` holds the
    record count of every landing batch, so batches with nothing decodable
    still appear (as skipped). Both inputs are batch-level after one
    aggregation each; the join is between two small tables.
    """
    checks = bar_checks()
    any_bad = F.lit(False)
    for c in checks:
        any_bad = any_bad | F.coalesce(c.violation, F.lit(False))
    counts = count_checks(
        with_allow_flag(kept, allow),
        checks,
        group_cols,
        extra=[F.count_if(any_bad).alias("bad_bars")],
    ).withColumnRenamed("total_rows", "kept")
    count_cols = ["kept", "bad_bars"] + [failed_col(n) for n in BAR_CHECK_NAMES]
    joined = received.join(counts, list(group_cols), "left").select(
        *group_cols,
        "received",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
    )
    return _with_outcome(joined)


def judge_records(records: DataFrame, allow: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    """The same judgement as :func:`batch_judgement` in one aggregation over decoded records.

    ``records`` include unkeyed ones; checks count only kept bars. Meant for
    a micro-batch whose records are already cached, where one pass beats a
    second aggregation and a join.
    """
    checks = bar_checks()
    kept = F.col("symbol").isNotNull()
    any_bad = F.lit(False)
    for c in checks:
        any_bad = any_bad | F.coalesce(c.violation, F.lit(False))
    counts = count_checks(
        with_allow_flag(records, allow),
        checks,
        group_cols,
        scope=kept,
        extra=[F.count(F.lit(1)).alias("received"), F.count_if(kept & any_bad).alias("bad_bars")],
    )
    return _with_outcome(counts.withColumnRenamed("total_rows", "kept"))


@cache
def _outcome_columns() -> dict[str, Column]:
    """Outcome and failed checks from a batch's counts, built once, as a stream judges in every micro-batch."""
    failed_any = F.greatest(*[F.col(failed_col(n)) for n in BAR_CHECK_NAMES]) > 0
    outcome = F.when(F.col("kept") == 0, F.lit(SKIPPED)).when(failed_any, F.lit(BLOCKED)).otherwise(F.lit(LOADED))
    failed_names = non_empty_array(*[F.when(F.col(failed_col(n)) > 0, F.lit(n)) for n in BAR_CHECK_NAMES])
    failed = F.when((F.col("kept") > 0) & failed_any, failed_names).otherwise(F.array().cast("array<string>"))
    return {"outcome": outcome, "failed_checks": failed}


def _with_outcome(counts: DataFrame) -> DataFrame:
    return counts.withColumns(_outcome_columns())


def batch_gate(judgement: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    return judgement.select(*group_cols, "outcome", "failed_checks")


def batch_counts(judgement: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    """received = loaded + blocked + dropped for every batch."""
    kept = F.col("kept")
    return judgement.select(
        *group_cols,
        F.col("received"),
        kept,
        (F.col("received") - kept).alias("dropped"),
        F.when(F.col("outcome") == LOADED, kept).otherwise(F.lit(0)).cast("long").alias("loaded"),
        F.when(F.col("outcome") == BLOCKED, kept).otherwise(F.lit(0)).cast("long").alias("blocked"),
    )


def suite_report(judgement: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    """Seven report rows per batch with kept bars, in suite order."""
    judged = judgement.where(F.col("kept") > 0).withColumnRenamed("kept", "total_rows")
    return report_rows(judged, bar_checks(), group_cols)


def batches_with(judgement: DataFrame, outcome: str, group_cols: Sequence[str] = BATCH) -> DataFrame:
    return judgement.where(F.col("outcome") == outcome).select(*group_cols)


def gated_bars(kept: DataFrame, judgement: DataFrame, group_cols: Sequence[str] = BATCH) -> DataFrame:
    """Kept bars of every loaded batch; bars of blocked and skipped batches are absent."""
    return kept.join(batches_with(judgement, LOADED, group_cols), list(group_cols), "left_semi")


def quarantined_bars(kept: DataFrame, judgement: DataFrame, allow: DataFrame) -> DataFrame:
    """Kept bars of blocked batches, with the batch's failed checks and the bar's own violations."""
    blocked = judgement.where(F.col("outcome") == BLOCKED).select(
        "landing_batch", F.col("failed_checks").alias("batch_failed_checks")
    )
    flagged = with_violation_flags(kept.join(blocked, "landing_batch"), allow)
    return flagged.select(*kept.columns, "batch_failed_checks", own_violations().alias("own_violations"))


def blocked_good_bars(judgement: DataFrame) -> DataFrame:
    """Bars that violate no check but were lost with their blocked batch."""
    good = F.col("kept") - F.col("bad_bars")
    return judgement.where(F.col("outcome") == BLOCKED).select(
        "landing_batch",
        "kept",
        "bad_bars",
        good.alias("good_bars"),
        (good / F.col("kept")).cast("double").alias("good_share"),
    )


def row_fate_totals(counts: DataFrame) -> DataFrame:
    """Where every landed record went, summed over batches, one row per fate."""
    fates = ("dropped", "blocked", "loaded")
    totals = counts.agg(
        *[F.sum(f).cast("long").alias(f"{f}_records") for f in fates],
        *[F.count_if(F.col(f) > 0).alias(f"{f}_batches") for f in fates],
    )
    rows = [
        F.struct(
            F.lit(f).alias("fate"),
            F.coalesce(F.col(f"{f}_records"), F.lit(0)).cast("long").alias("records"),
            F.col(f"{f}_batches").cast("long").alias("batches"),
        )
        for f in fates
    ]
    return totals.select(F.inline(F.array(*rows)))


def symbol_averages(bars: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-symbol rounded average prices (and row count) within each group.

    A partial aggregate runs before the shuffle, so a hot symbol costs one
    small buffer per task rather than a skewed partition.
    """
    return bars.groupBy(*group_cols, "symbol").agg(F.count(F.lit(1)).alias("rows"), *rounded_averages())


def latest_loaded_batch(judgement: DataFrame) -> DataFrame:
    """One row (or none) holding the highest loaded landing batch."""
    return (
        judgement.where(F.col("outcome") == LOADED)
        .agg(F.max("landing_batch").alias("landing_batch"))
        .where(F.col("landing_batch").isNotNull())
    )


def latest_snapshot(kept: DataFrame, judgement: DataFrame) -> DataFrame:
    """Per-symbol averages of the latest loaded batch only."""
    latest = latest_loaded_batch(judgement)
    bars = kept.join(F.broadcast(latest), "landing_batch", "left_semi")
    return symbol_averages(bars).drop("rows")


def snapshot_versions(averages: DataFrame, judgement: DataFrame) -> DataFrame:
    """Each loaded batch's averages, valid from that batch until the next loaded batch."""
    loaded = batches_with(judgement, LOADED)
    spans = next_in_order(loaded, "landing_batch", "valid_to_batch")
    return averages.join(spans, "landing_batch").select(
        F.col("landing_batch").alias("valid_from_batch"),
        "valid_to_batch",
        "symbol",
        "avg_open",
        "avg_high",
        "avg_low",
        "avg_close",
    )


def summary_report(averages: DataFrame) -> DataFrame:
    """The three averages-table checks for every batch with kept bars, over that batch's averages."""
    return summary_report_of(averages, ["landing_batch"])


def recoverable_bars(quarantined: DataFrame, accepted: DataFrame) -> DataFrame:
    """Good bars of blocked batches that the accepted table lacks, one per symbol and bar time.

    The record of the highest landing batch counts, then the latest to arrive.
    """
    good = quarantined.where(F.size("own_violations") == 0).withColumn("bar_time", bar_time("date"))
    known = accepted.select("symbol", bar_time("date").alias("bar_time")).distinct()
    order = ("landing_batch", "arrived_at", "topic_part", "msg_offset")
    return (
        good.where(F.col("bar_time").isNotNull())
        .join(known, ["symbol", "bar_time"], "left_anti")
        .groupBy("symbol", "bar_time")
        .agg(F.max(F.struct(*order, "id", "date", *PRICES)).alias("bar"), F.count(F.lit(1)).alias("candidates"))
        .select("symbol", "bar_time", "bar.*", "candidates")
    )
