"""Stream monitoring over decoded records: lateness, revisions, duplicates, lag, symbols.

Per-key work that could meet a hot key (a ticker holding a large share of
the stream, or one junk value repeated many times) is written as
aggregations, which combine partially before the shuffle, or as two-level
aggregations (first by a finer key, then by the reported key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.functions.columns import bar_time, fold_symbol, local_to_utc_micros
from tickgate.operators.checks import VIOLATION_COLUMNS, with_allow_flag, with_violation_flags
from tickgate.schemas import EXCHANGE_ZONE, PRICES

LATE_AFTER_S = 3600


def with_lateness(kept: DataFrame) -> DataFrame:
    """Kept bars with a bar time, and lateness_s: arrival minus the bar's end (bar time + 5 min, exchange zone)."""
    timed = kept.withColumn("bar_time", bar_time("date")).where(F.col("bar_time").isNotNull())
    bar_end = F.col("bar_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(5))
    lateness = (F.unix_micros("arrived_at") - local_to_utc_micros(bar_end, EXCHANGE_ZONE)) / F.lit(1e6)
    return timed.withColumn("lateness_s", lateness.cast("double"))


def arrival_lateness(kept: DataFrame) -> DataFrame:
    late = with_lateness(kept)
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness_s") > LATE_AFTER_S).alias("late"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def approx_lateness_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of lateness per stream partition, rank error at most n/accuracy."""
    late = with_lateness(kept)
    q = F.percentile_approx("lateness_s", [0.5, 0.99], accuracy)
    return late.groupBy("topic_part").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic_part", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")
    )


def bar_revisions(kept: DataFrame) -> DataFrame:
    """Bars sent with two or more distinct price tuples, with first and last close by arrival.

    Level one groups by (symbol, bar_time, prices), where NULL equals NULL and
    NaN equals NaN; level two counts the tuples per bar.
    """
    timed = kept.withColumn("bar_time", bar_time("date")).where(F.col("bar_time").isNotNull())
    order = F.struct("arrived_at", "topic_part", "msg_offset", "close")
    tuples = timed.groupBy("symbol", "bar_time", *PRICES).agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    bars = tuples.groupBy("symbol", "bar_time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("messages"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return bars.where(F.col("versions") >= 2).select(
        "symbol",
        "bar_time",
        "versions",
        "messages",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
    )


def message_duplicate_report(messages: DataFrame) -> DataFrame:
    """Per landing batch: rows, distinct records, landed copies, and producer retries.

    A retry is a record whose non-NULL value text was already sent by an
    earlier record (by arrived_at, topic_part, msg_offset). Per batch that is
    its records with a value minus the values whose first record is in the
    batch, which needs only a grouped minimum per value, not a window.
    """
    rows = messages.groupBy("landing_batch").agg(F.count(F.lit(1)).alias("rows"))
    records = messages.distinct()
    per_batch = records.groupBy("landing_batch").agg(
        F.count(F.lit(1)).alias("records"), F.count("value").alias("with_value")
    )
    firsts = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("arrived_at", "topic_part", "msg_offset", "landing_batch")).alias("f"))
        .groupBy(F.col("f.landing_batch").alias("landing_batch"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return (
        rows.join(per_batch, "landing_batch")
        .join(firsts, "landing_batch", "left")
        .select(
            "landing_batch",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("landed_copies"),
            (F.col("with_value") - F.coalesce("firsts", F.lit(0))).cast("long").alias("retries"),
        )
    )


def stream_partition_lag(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per stream partition: records available, committed position of the stopped run, and the lag."""
    available = messages.groupBy("topic_part").agg((F.max("msg_offset") + 1).alias("available"))
    committed = (
        checkpoints.where(F.col("committed"))
        .groupBy("topic_part")
        .agg(F.max("end_offset").alias("committed"))
    )
    parts = messages.select("topic_part").union(checkpoints.select("topic_part")).distinct()
    out = parts.join(available, "topic_part", "left").join(committed, "topic_part", "left").select(
        "topic_part",
        F.coalesce("available", F.lit(0)).cast("long").alias("available"),
        F.coalesce("committed", F.lit(0)).cast("long").alias("committed"),
    )
    return out.withColumn("lag", F.greatest(F.col("available") - F.col("committed"), F.lit(0)).cast("long"))


def unknown_symbols(kept: DataFrame, allow: DataFrame) -> DataFrame:
    """Symbols the allow-list rejects: how often, in how many batches, first and last arrival, near match."""
    rejected = with_allow_flag(kept, allow).where(F.col("_allowed").isNull())
    per_batch = rejected.groupBy("symbol", "landing_batch").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")
    )
    per_symbol = per_batch.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("bars"),
        F.count(F.lit(1)).alias("batches"),
        F.min("lo").alias("first_arrival"),
        F.max("hi").alias("last_arrival"),
    )
    folded = per_symbol.withColumn("_fold", fold_symbol(F.col("symbol")))
    targets = (
        allow.withColumn("_fold", fold_symbol(F.col("symbol")))
        .groupBy("_fold")
        .agg(F.min("symbol").alias("near_match"))
    )
    return folded.join(targets, "_fold", "left").drop("_fold")


def symbol_violation_scorecard(kept: DataFrame, allow: DataFrame) -> DataFrame:
    """Per symbol, its kept bars and how many violate each bar check."""
    flagged = with_violation_flags(kept, allow)
    cols = ["date_null", "open_null", "close_null", "non_positive", "high_below_low", "not_allowed"]
    assert set(cols) <= set(VIOLATION_COLUMNS.values())
    return flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), *[F.count_if(F.col(c)).alias(c) for c in cols]
    )


def symbol_counts(kept: DataFrame) -> DataFrame:
    """Kept bars per symbol and the last landing batch that carried one."""
    return kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.max("landing_batch").alias("last_batch"))


def approx_distinct_bars(kept: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct bar times per symbol from an HLL sketch (exact for small counts)."""
    dated = kept.where(F.col("date").isNotNull())
    return dated.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("date", lg_k)).alias("distinct_bars"),
    )


def approx_heavy_symbols(
    kept: DataFrame, report_share: float = 0.015, k: int = 1000, max_tracked: int = 10000
) -> DataFrame:
    """Symbols holding a large share of kept bars, from a mergeable frequent-items sketch.

    The sketch's count error is a small fraction of N (well under 0.5% with
    ``max_tracked`` items), so reporting estimates of at least 1.5% of N
    includes every symbol at 2% or more and none below 1%.
    """
    top = kept.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(symbol, {int(k)}, {int(max_tracked)})").alias("top")
    )
    items = top.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("symbol"), F.col("t.count").cast("long").alias("estimate"), "n"
    )
    return items.where(F.col("estimate") >= F.col("n") * F.lit(report_share)).select(
        "symbol", "estimate", (F.col("estimate") / F.col("n")).cast("double").alias("share")
    )


def approx_close_quantiles(versions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of the close per symbol (non-NULL, non-NaN), values from the data."""
    closes = versions.where(F.col("close").isNotNull() & ~F.isnan("close"))
    q = F.percentile_approx("close", [0.5, 0.95], accuracy)
    return closes.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p95")
    )
