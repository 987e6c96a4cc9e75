"""Analytics over the accepted-bars table.

Everything starts from ``latest_versions``: one row per (symbol, bar time),
the most recently loaded version. Ordered per-symbol work is always split
by trading day or by clock hour, so no task ever holds a symbol's whole
history, however hot the symbol.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.functions.columns import bar_time, epoch_micros_ntz, rounded_averages
from tickgate.operators.checks import ALLOWED_FLAG, with_allow_flag
from tickgate.schemas import PRICES, SESSION_OPEN_MINUTE, SESSION_SLOTS, SLOT_MINUTES

# Functions here run in Python workers; ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION_COLUMNS = ("symbol", "bar_time", "id") + PRICES + ("loaded_at",)
HOUR_MICROS = 3600 * 1_000_000


def with_bar_time(df: DataFrame) -> DataFrame:
    return df.withColumn("bar_time", bar_time("date"))


def latest_versions(loaded: DataFrame) -> DataFrame:
    """One row per (symbol, bar_time): greatest loaded_at, then greatest id (NULL lowest).

    Replays, exact repeats and restatements collapse. Rows whose date does not
    parse are excluded. ``max`` over a struct keeps the whole winning row and
    aggregates partially before the shuffle.
    """
    timed = with_bar_time(loaded).where(F.col("bar_time").isNotNull())
    best = timed.groupBy("symbol", "bar_time").agg(
        F.max(F.struct("loaded_at", "id", *PRICES)).alias("v")
    )
    return best.select("symbol", "bar_time", "v.id", *[f"v.{p}" for p in PRICES], "v.loaded_at")


def history_averages(versions: DataFrame) -> DataFrame:
    """Per-symbol averages over all accepted history, each bar once."""
    return versions.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), *rounded_averages())


def _ohlc(versions: DataFrame, period: Column, name: str) -> DataFrame:
    return versions.groupBy("symbol", period.alias(name)).agg(
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.count(F.lit(1)).alias("bars"),
    )


def hour_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def daily_ohlc(versions: DataFrame) -> DataFrame:
    """One bar per symbol and calendar day; NaN orders above numbers, NULLs are skipped."""
    return _ohlc(versions, F.to_date("bar_time"), "day")


def hourly_ohlc(versions: DataFrame) -> DataFrame:
    """One bar per symbol and clock hour."""
    return _ohlc(versions, hour_start(F.col("bar_time")), "hour_start")


def latest_close(versions: DataFrame, allow: DataFrame) -> DataFrame:
    """Newest bar of every symbol, with whether the symbol is currently tracked."""
    latest = versions.groupBy("symbol").agg(
        F.max("bar_time").alias("bar_time"), F.max_by("close", "bar_time").alias("close")
    )
    return with_allow_flag(latest, allow).select(
        "symbol", "bar_time", "close", F.col(ALLOWED_FLAG).isNotNull().alias("tracked")
    )


def daily_close_returns(daily: DataFrame) -> DataFrame:
    """Day-over-day close return per symbol.

    One row per symbol and trading day, so each symbol's ordered group is
    bounded by the calendar, not by data volume.
    """
    w = Window.partitionBy("symbol").orderBy("day")
    prev = daily.select(
        "symbol",
        "day",
        F.lag("day").over(w).alias("prev_day"),
        "close",
        F.lag("close").over(w).alias("prev_close"),
    ).where(F.col("prev_day").isNotNull())
    ret = F.when(
        F.col("close").isNotNull() & F.col("prev_close").isNotNull() & (F.col("prev_close") != 0),
        F.col("close").cast("double") / F.col("prev_close").cast("double") - F.lit(1.0),
    )
    return prev.withColumn("ret", ret)


def market_movers(returns: DataFrame, trading_days: DataFrame, places: int = 10) -> DataFrame:
    """The strongest gainers and losers of each day, among symbols that also traded on the market's previous day.

    ``trading_days`` has one row per day on which any symbol traded. Equal
    returns are placed by symbol.
    """
    calendar = trading_days.select("day", F.lag("day").over(Window.orderBy("day")).alias("prev_day"))
    ret = F.col("ret")
    moved = (
        returns.where(~F.isnan(ret) & (F.abs(ret) != float("inf")) & (ret != 0))
        .join(calendar, ["day", "prev_day"], "left_semi")
        .withColumn("side", F.when(ret > 0, "gainer").otherwise("loser"))
    )
    strongest = Window.partitionBy("day", "side").orderBy(F.desc(F.abs("ret")), "symbol")
    return (
        moved.withColumn("place", F.row_number().over(strongest))
        .where(F.col("place") <= places)
        .select("day", "side", "place", "symbol", "prev_close", "close", "ret")
    )


def trailing_hour_mean_close(versions: DataFrame) -> DataFrame:
    """Mean of the non-NULL closes in (bar_time - 60 min, bar_time] per symbol.

    Bars are grouped by (symbol, clock hour); each bar is also copied into the
    following hour as context, so every window is complete inside one group of
    at most two hours of one symbol's bars.
    """
    base = versions.select(
        "symbol", "bar_time", "close", epoch_micros_ntz("bar_time").alias("t")
    ).withColumn("h", F.floor(F.col("t") / F.lit(HOUR_MICROS)))
    own = base.withColumn("own", F.lit(True))
    context = base.withColumn("h", F.col("h") + 1).withColumn("own", F.lit(False))
    w = Window.partitionBy("symbol", "h").orderBy("t").rangeBetween(-(HOUR_MICROS - 1), 0)
    return (
        own.unionByName(context)
        .select(
            "symbol",
            "bar_time",
            "own",
            F.count("close").over(w).alias("n"),
            F.avg("close").over(w).alias("mean_close"),
        )
        .where(F.col("own"))
        .drop("own")
    )


def _slot_minute(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def at_slot(ts: Column) -> Column:
    """Whether a bar time is one of the 78 session slots 09:30, 09:35 ... 15:55."""
    m = _slot_minute(ts)
    last = SESSION_OPEN_MINUTE + (SESSION_SLOTS - 1) * SLOT_MINUTES
    return (
        (F.second(ts) == 0)
        & (m >= SESSION_OPEN_MINUTE)
        & (m <= last)
        & (((m - SESSION_OPEN_MINUTE) % SLOT_MINUTES) == 0)
    )


def session_grid(versions: DataFrame) -> DataFrame:
    """All 78 slots of every (symbol, day) that has at least one bar at a slot time."""
    days = versions.where(at_slot(F.col("bar_time"))).select("symbol", F.to_date("bar_time").alias("day")).distinct()
    slots = days.select("symbol", "day", F.explode(F.sequence(F.lit(0), F.lit(SESSION_SLOTS - 1))).alias("slot"))
    minutes = F.lit(SESSION_OPEN_MINUTE) + F.col("slot") * SLOT_MINUTES
    return slots.select(
        "symbol",
        "day",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes)).alias("slot_time"),
    )


def missing_bar_slots(versions: DataFrame) -> DataFrame:
    grid = session_grid(versions)
    present = versions.select("symbol", F.col("bar_time").alias("slot_time"))
    return grid.join(present, ["symbol", "slot_time"], "left_anti").select("symbol", "day", "slot_time")


def forward_filled_bars(versions: DataFrame) -> DataFrame:
    """Complete session grid; a missing slot repeats the latest earlier non-NULL close of the day.

    Bars between the slots are not listed, but their closes fill later slots.
    """
    bars = versions.select("symbol", F.col("bar_time").alias("slot_time"), *PRICES, F.lit(False).alias("filled"))
    gaps = missing_bar_slots(versions).select(
        "symbol", "slot_time", *[F.lit(None).cast("float").alias(p) for p in PRICES], F.lit(True).alias("filled")
    )
    day = Window.partitionBy("symbol", F.to_date("slot_time")).orderBy("slot_time")
    prev_close = F.last("close", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    return (
        bars.unionAll(gaps)
        .select(
            "symbol",
            "slot_time",
            *[F.when(F.col("filled"), prev_close).otherwise(F.col(p)).alias(p) for p in PRICES],
            "filled",
        )
        .where(at_slot(F.col("slot_time")))
    )


def intraday_drawdown(versions: DataFrame) -> DataFrame:
    """Largest fall from the day's running peak close, per symbol and day.

    A bar whose peak so far is 0 has no drawdown.
    """
    bars = versions.where(F.col("close").isNotNull() & ~F.isnan("close")).select(
        "symbol", "bar_time", F.col("close").cast("double").alias("close"), F.to_date("bar_time").alias("day")
    )
    w = Window.partitionBy("symbol", "day").orderBy("bar_time").rowsBetween(Window.unboundedPreceding, 0)
    dd = bars.withColumn("peak", F.max("close").over(w)).withColumn(
        "dd", F.try_divide(F.col("peak") - F.col("close"), F.col("peak"))
    )
    agg = dd.groupBy("symbol", "day").agg(
        F.max("dd").alias("max_dd"),
        F.min_by("bar_time", F.when(F.col("dd").isNotNull(), F.struct(-F.col("dd"), F.col("bar_time")))).alias("at"),
    )
    mdd = F.coalesce(F.col("max_dd"), F.lit(0.0))
    return agg.select(
        "symbol", "day", mdd.alias("max_drawdown"), F.when(mdd > 0, F.col("at")).alias("trough_time")
    )


def _positive_finite(c: Column) -> Column:
    return c.isNotNull() & (c > 0) & ~F.isnan(c) & (c != F.lit(float("inf")))


def realized_volatility(versions: DataFrame) -> DataFrame:
    """sqrt(sum of squared 5-minute log returns) per symbol and day."""
    bars = versions.select("symbol", "bar_time", F.to_date("bar_time").alias("day"), F.col("close").cast("double").alias("c"))
    w = Window.partitionBy("symbol", "day").orderBy("bar_time")
    paired = bars.withColumn("p", F.lag("c").over(w))
    valid = _positive_finite(F.col("c")) & _positive_finite(F.col("p"))
    r2 = F.when(valid, F.pow(F.log(F.col("c") / F.col("p")), 2))
    out = paired.groupBy("symbol", "day").agg(F.count_if(valid).alias("returns"), F.sum(r2).alias("ss"))
    return out.select("symbol", "day", "returns", F.when(F.col("returns") > 0, F.sqrt("ss")).alias("rv"))


def price_spike_alerts(versions: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Bars whose close moved by at least ``threshold`` (as a fraction) from the previous bar of the day.

    Consecutive bars by bar time within a symbol's trading day; both closes
    must be positive and finite. direction is 'up' or 'down'.
    """
    bars = versions.select("symbol", "bar_time", F.to_date("bar_time").alias("day"), "close")
    w = Window.partitionBy("symbol", "day").orderBy("bar_time")
    paired = bars.select(
        "symbol",
        "bar_time",
        F.lag("bar_time").over(w).alias("prev_bar_time"),
        F.lag("close").over(w).alias("prev_close"),
        "close",
    )
    valid = _positive_finite(F.col("close").cast("double")) & _positive_finite(F.col("prev_close").cast("double"))
    move = F.col("close").cast("double") / F.col("prev_close").cast("double") - F.lit(1.0)
    return (
        paired.where(valid)
        .withColumn("pct_move", move)
        .where(F.abs("pct_move") >= F.lit(threshold))
        .withColumn("direction", F.when(F.col("pct_move") > 0, F.lit("up")).otherwise(F.lit("down")))
    )


def daily_symbol_coverage(versions: DataFrame, allow: DataFrame) -> DataFrame:
    """Per calendar day with accepted bars and per allowed symbol: bars that day and whether any.

    The distinct days, a list bounded by the calendar, are laid out for each
    allowed symbol; the bar counts are then joined on (day, symbol).
    """
    days = versions.agg(F.collect_set(F.to_date("bar_time")).alias("days"))
    grid = allow.join(F.broadcast(days)).select("symbol", F.explode("days").alias("day"))
    counts = (
        versions.join(allow, "symbol", "left_semi")
        .groupBy(F.to_date("bar_time").alias("day"), "symbol")
        .agg(F.count(F.lit(1)).alias("bars"))
    )
    out = grid.join(counts, ["day", "symbol"], "left").select(
        "day", "symbol", F.coalesce("bars", F.lit(0)).cast("long").alias("bars")
    )
    return out.withColumn("covered", F.col("bars") > 0)


def stale_symbols(versions: DataFrame, allow: DataFrame, threshold_days: int = 3) -> DataFrame:
    """Allowed symbols whose accepted bars stop short of the history's newest day.

    One row per allowed symbol: its last bar time (NULL if it has none), the
    calendar days between its last day and the newest day of the whole
    history, and stale when that gap is at least ``threshold_days`` or the
    symbol has no bar at all.
    """
    last = versions.groupBy("symbol").agg(F.max("bar_time").alias("last_bar_time"))
    newest = versions.agg(F.max(F.to_date("bar_time")).alias("d")).first()["d"]
    joined = allow.join(last, "symbol", "left")
    behind = F.datediff(F.lit(newest), F.to_date("last_bar_time")) if newest is not None else F.lit(None).cast("int")
    return joined.select(
        "symbol",
        "last_bar_time",
        behind.alias("days_behind"),
        (F.col("last_bar_time").isNull() | (behind >= F.lit(threshold_days))).alias("stale"),
    )


# Exponentially weighted moving average, as a day-chunked linear scan.
EWMA_SPAN = 12
EWMA_ALPHA = 2.0 / (EWMA_SPAN + 1)


def _decay(closes):
    """Weight left of a state after a number of further closes; never 0, so that an infinite state stays infinite."""
    return np.maximum((1.0 - EWMA_ALPHA) ** np.asarray(closes, dtype=np.float64), np.finfo(np.float64).tiny)


def _scan_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zero-start EWMA scan of every (symbol, day) run in a partition sorted by symbol, day, time.

    For each bar: local = alpha*close + (1-alpha)*local over the day's non-NULL
    closes so far, and cnt, the number of those closes. A run never crosses a
    partition, because rows are hash-partitioned by (symbol, day); one that
    crosses into the next batch carries its state along. All runs of a batch
    are summed together, over spans of closes that double in each step.
    """
    key, carried, before = None, 0.0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        symbol, day = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("symbol", "day"))
        known = batch.column("close").is_valid().to_numpy(zero_copy_only=False)
        close = batch.column("close").fill_null(0.0).to_numpy()[known]
        starts = np.append(key != (symbol[0], day[0]), (symbol[1:] != symbol[:-1]) | (day[1:] != day[:-1]))
        run = np.cumsum(starts)
        seen = np.cumsum(known)
        rank = seen - np.append(0, (seen - known)[starts])[run]
        with np.errstate(invalid="ignore", over="ignore"):
            local, place, span = EWMA_ALPHA * close, rank[known], 1
            while span < place.max(initial=0):
                local[span:] += np.where(place[span:] > span, _decay(span) * local[:-span], 0.0)
                span *= 2
            local = np.where(rank > 0, np.append(local, 0.0)[seen - 1], 0.0)
            local = np.where(run == 0, local + _decay(rank) * carried, local)
        cnt = np.where(run == 0, rank + before, rank)
        key, carried, before = (symbol[-1], day[-1]), local[-1], cnt[-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(local), pa.array(cnt.astype(np.int64))], [*batch.schema.names, "local", "cnt"]
        )


def _chain_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starting state of every day from the previous days of its symbol (one summary row per day).

    Input is partitioned by symbol and sorted by day. A day's start is the
    previous day's end state; before any close it is the day's first close,
    which makes the first value equal that close.
    """
    last, state = None, None
    for batch in batches:
        seeds, prior = [], []
        for row in batch.to_pylist():
            if row["symbol"] != last:
                last, state = row["symbol"], None
            prior.append(state is not None)
            seeds.append(row["first_close"] if state is None else state)
            if seeds[-1] is not None:
                state = row["local_end"] + float(_decay(row["cnt_end"])) * seeds[-1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("symbol"), batch.column("day"), pa.array(seeds, pa.float64()), pa.array(prior, pa.bool_())],
            ["symbol", "day", "seed", "has_prior"],
        )


def ewma_close(versions: DataFrame) -> DataFrame:
    """EWMA of the close (12-bar span) per symbol through the whole history, bar by bar.

    The recurrence is linear, so each (symbol, day) is scanned from a zero
    state in parallel, a symbol's days (one summary row each, bounded by the
    calendar) are chained to get each day's starting state, and every bar adds
    the decayed start: ewma = local + (1 - alpha)^k * start, k counting the
    day's non-NULL closes so far. Both scans run once per partition over rows
    sorted inside it, not once per group. A NULL close leaves the average as it
    is; NaN and infinite closes go through it as doubles do.
    """
    bars = versions.select(
        "symbol",
        F.to_date("bar_time").alias("day"),
        epoch_micros_ntz("bar_time").alias("t"),
        "bar_time",
        F.col("close").cast("double").alias("close"),
    )
    scanned = (
        bars.repartition("symbol", "day")
        .sortWithinPartitions("symbol", "day", "t")
        .mapInArrow(
            _scan_days,
            "symbol string, day date, t long, bar_time timestamp_ntz, close double, local double, cnt long",
        )
    )
    summary = scanned.groupBy("symbol", "day").agg(
        F.max_by("local", "t").alias("local_end"),
        F.max("cnt").alias("cnt_end"),
        F.min_by("close", F.when(F.col("close").isNotNull(), F.col("t"))).alias("first_close"),
    )
    chained = (
        summary.repartition("symbol")
        .sortWithinPartitions("symbol", "day")
        .mapInArrow(_chain_days, "symbol string, day date, seed double, has_prior boolean")
    )
    weight = F.greatest(F.pow(F.lit(1.0 - EWMA_ALPHA), F.col("cnt")), F.lit(sys.float_info.min))
    started = F.col("has_prior") | (F.col("cnt") > 0)
    return scanned.join(chained, ["symbol", "day"]).select(
        "symbol",
        "bar_time",
        F.col("close").cast("float").alias("close"),
        F.when(started, F.col("local") + weight * F.col("seed")).alias("ewma"),
    )


def version_history(loaded: DataFrame) -> DataFrame:
    """Every version of each bar's prices with the span of load times in which it was the newest.

    Of rows loaded at the same instant the one with the greatest id counts. A
    replay with unchanged prices starts no version; a return to earlier prices does.
    """
    timed = with_bar_time(loaded).where(F.col("bar_time").isNotNull())
    loads = timed.groupBy("symbol", "bar_time", "loaded_at").agg(F.max(F.struct("id", *PRICES)).alias("v"))
    w = Window.partitionBy("symbol", "bar_time").orderBy("loaded_at")
    same = F.lag(F.lit(True), 1, False).over(w)
    for price in PRICES:
        same = same & F.col(f"v.{price}").eqNullSafe(F.lag(f"v.{price}").over(w))
    return (
        loads.withColumn("same", same)
        .where(~F.col("same"))
        .select(
            "symbol",
            "bar_time",
            F.row_number().over(w).alias("version"),
            F.col("loaded_at").alias("known_from"),
            F.lead("loaded_at").over(w).alias("known_to"),
            *[f"v.{price}" for price in PRICES],
        )
        .withColumn("version", F.col("version").cast("long"))
    )


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of every two symbols with at least two returns over equal periods.

    Symbols meet on the period, so the work is split by day. The coefficient is
    NULL if either symbol's paired returns are all equal.
    """
    finite = returns.where(F.col("ret").isNotNull() & ~F.isnan("ret") & (F.abs("ret") < F.lit(float("inf"))))
    sides = [finite.select("day", "prev_day", F.col("symbol").alias(f"symbol_{s}"), F.col("ret").alias(s)) for s in "ab"]
    spread = F.when((F.min("a") < F.max("a")) & (F.min("b") < F.max("b")), F.stddev_pop("a") * F.stddev_pop("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation")))
    return (
        sides[0]
        .join(sides[1], ["day", "prev_day"])
        .where("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop("a", "b"), spread).alias("correlation"))
        .where("n >= 2")
        .withColumn("correlation", F.when(F.col("correlation").isNotNull(), bounded))
    )


def reconciled_with_quotes(versions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Bars found in the accepted history, in the quote documents or in both, with their closes.

    ``quotes`` has symbol, bar_time and quote_close, one row per bar.
    """
    history = versions.select("symbol", "bar_time", F.col("close").alias("history_close"), F.lit(True).alias("in_history"))
    both = quotes.withColumn("in_quotes", F.lit(True)).join(history, ["symbol", "bar_time"], "full_outer")
    status = (
        F.when(F.col("in_history").isNull(), F.lit("quotes_only"))
        .when(F.col("in_quotes").isNull(), F.lit("history_only"))
        .otherwise(F.lit("both"))
    )
    return both.select(
        "symbol",
        "bar_time",
        status.alias("status"),
        "quote_close",
        "history_close",
        (F.col("history_close").cast("double") - F.col("quote_close")).alias("close_diff"),
    )
