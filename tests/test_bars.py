"""Accepted-bars analytics against DuckDB statements of the same results and plain-Python references."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of, same_float
from tickgate.operators import bars as br
from tickgate.operators import monitoring as mon
from tickgate.plans import bar_jobs

STATED = {
    "bars_latest_version": (bar_jobs.bars_latest_version, bar_jobs.BARS_LATEST_VERSION_SQL),
    "history_symbol_averages": (bar_jobs.history_symbol_averages, bar_jobs.HISTORY_SYMBOL_AVERAGES_SQL),
    "bar_version_history": (bar_jobs.bar_version_history, bar_jobs.BAR_VERSION_HISTORY_SQL),
    "return_correlations": (bar_jobs.return_correlations, bar_jobs.RETURN_CORRELATIONS_SQL),
    "daily_ohlc": (bar_jobs.daily_ohlc, bar_jobs.DAILY_OHLC_SQL),
    "hourly_ohlc": (bar_jobs.hourly_ohlc, bar_jobs.HOURLY_OHLC_SQL),
    "latest_close": (bar_jobs.latest_close, bar_jobs.LATEST_CLOSE_SQL),
    "daily_close_returns": (bar_jobs.daily_close_returns, bar_jobs.DAILY_CLOSE_RETURNS_SQL),
    "trailing_hour_mean_close": (bar_jobs.trailing_hour_mean_close, bar_jobs.TRAILING_HOUR_MEAN_CLOSE_SQL),
    "missing_bar_slots": (bar_jobs.missing_bar_slots, bar_jobs.MISSING_BAR_SLOTS_SQL),
    "forward_filled_bars": (bar_jobs.forward_filled_bars, bar_jobs.FORWARD_FILLED_BARS_SQL),
    "realized_volatility": (bar_jobs.realized_volatility, bar_jobs.REALIZED_VOLATILITY_SQL),
    "daily_symbol_coverage": (bar_jobs.daily_symbol_coverage, bar_jobs.DAILY_SYMBOL_COVERAGE_SQL),
    "duplicate_load_report": (bar_jobs.duplicate_load_report, bar_jobs.DUPLICATE_LOAD_REPORT_SQL),
    "content_record_ids": (bar_jobs.content_record_ids, bar_jobs.CONTENT_RECORD_IDS_SQL),
    "allow_list": (bar_jobs.gate_jobs.allow_list, bar_jobs.ALLOW_LIST_SQL),
    "stale_symbols": (bar_jobs.stale_symbols, bar_jobs.STALE_SYMBOLS_SQL),
}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_duckdb_statement(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, sql = STATED[name]
    df = job(spark, root)
    assert rows_of(df) == duck_rows(root, sql, df.columns)


def test_latest_version_prefers_newest_load_then_greatest_id(spark):
    loaded = spark.createDataFrame(
        [
            ("a", "X", "2026-01-05 09:30:00", 1.0, 1.0, 1.0, 1.0, "2026-01-05 15:00:00"),
            ("b", "X", "2026-01-05T09:30:00Z", 2.0, 2.0, 2.0, 2.0, "2026-01-05 16:00:00"),
            (None, "X", "2026-01-05 09:35:00", 3.0, 3.0, 3.0, 3.0, "2026-01-05 16:00:00"),
            ("c", "X", "2026-01-05 09:35:00", 4.0, 4.0, 4.0, 4.0, "2026-01-05 16:00:00"),
            ("d", "X", "2026-02-30 09:35:00", 5.0, 5.0, 5.0, 5.0, "2026-01-05 16:00:00"),
            ("e", "X", "junk", 5.0, 5.0, 5.0, 5.0, "2026-01-05 16:00:00"),
        ],
        "id string, symbol string, date string, open float, high float, low float, close float, loaded_at string",
    ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    got = {str(r["bar_time"]): r["id"] for r in br.latest_versions(loaded).collect()}
    assert got == {"2026-01-05 09:30:00": "b", "2026-01-05 09:35:00": "c"}


def _brute_ewma(closes, alpha=2 / 13):
    out, state = [], None
    for c in closes:
        if c is not None:
            state = c if state is None else alpha * c + (1 - alpha) * state
        out.append(state)
    return out


def test_ewma_matches_sequential_recurrence(spark, sf0001):
    versions = bar_jobs.latest_versions(spark, sf0001)
    got = {(r["symbol"], r["bar_time"]): r["ewma"] for r in br.ewma_close(versions).collect()}
    by_symbol = {}
    for r in versions.orderBy("symbol", "bar_time").collect():
        by_symbol.setdefault(r["symbol"], []).append((r["bar_time"], r["close"]))
    assert sum(len(v) for v in by_symbol.values()) == len(got)
    for sym, series in by_symbol.items():
        want = _brute_ewma([c for _, c in series])
        for (t, _), w in zip(series, want):
            assert same_float(got[(sym, t)], w, rel=1e-9), (sym, t)


def test_ewma_null_and_nan_rules_across_days(spark):
    # Made-up series: NULL before the first close, a NULL inside, a NaN later, long days to cross blocks.
    rows = []
    for day in (5, 6):
        for i in range(70):
            close = None if (day == 5 and i < 3) or i == 40 else 10.0 + i * 0.1 + day
            if day == 6 and i == 60:
                close = float("nan")
            rows.append(("X", f"2026-01-{day:02d} {9 + i // 12:02d}:{(i % 12) * 5:02d}:00", close))
    versions = spark.createDataFrame(rows, "symbol string, date string, close float").withColumn(
        "bar_time", br.bar_time("date")
    )
    got = [r["ewma"] for r in br.ewma_close(versions).orderBy("bar_time").collect()]
    closes = [None if c is None else float(np.float32(c)) for _, _, c in rows]
    want = _brute_ewma(closes)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or same_float(g, w, rel=1e-9)


def _versions(spark, closes):
    """Bar versions of one made-up symbol on one day, from (time, close) pairs."""
    rows = [("X", f"2026-01-05 {time}:00", close, close, close, close) for time, close in closes]
    table = spark.createDataFrame(rows, "symbol string, date string, open float, high float, low float, close float")
    return table.withColumn("bar_time", br.bar_time("date"))


def test_ewma_carries_infinity_and_keeps_nan_closes(spark):
    versions = _versions(spark, [("09:30", 13.0), ("09:35", 26.0), ("09:40", math.inf), ("09:45", 1.0), ("09:50", math.nan)])
    got = [(r["close"], r["ewma"]) for r in br.ewma_close(versions).orderBy("bar_time").collect()]
    want = [(13.0, 13.0), (26.0, 15.0), (math.inf, math.inf), (1.0, math.inf), (math.nan, math.nan)]
    assert all(same_float(g, w) for pair in zip(got, want, strict=True) for g, w in zip(*pair, strict=True))


def test_drawdown_after_a_zero_peak_names_the_trough(spark):
    versions = _versions(spark, [("09:30", 0.0), ("09:35", 8.0), ("09:40", 6.0), ("09:45", 7.0)])
    row = br.intraday_drawdown(versions).first()
    assert row["max_drawdown"] == 0.25 and row["trough_time"].minute == 40


def test_missing_slots_are_filled_from_closes_between_slots(spark):
    versions = _versions(spark, [("09:30", 5.0), ("09:37", 6.0), ("09:45", None)])
    rows = br.forward_filled_bars(versions).orderBy("slot_time").collect()
    assert len(rows) == 78
    assert [(r["open"], r["filled"]) for r in rows[:5]] == [(5.0, False), (5.0, True), (6.0, True), (None, False), (6.0, True)]


def test_drawdown_matches_plain_python(spark, odd):
    versions = bar_jobs.latest_versions(spark, odd)
    got = {(r["symbol"], r["day"]): (r["max_drawdown"], r["trough_time"]) for r in br.intraday_drawdown(versions).collect()}
    days = {}
    for r in versions.orderBy("bar_time").collect():
        if r["close"] is None or math.isnan(r["close"]):
            continue
        days.setdefault((r["symbol"], r["bar_time"].date()), []).append((r["bar_time"], r["close"]))
    assert set(got) == set(days)
    for k, series in days.items():
        peak, best, at = -math.inf, 0.0, None
        for t, c in series:
            peak = max(peak, c)
            dd = (peak - c) / peak if peak else None
            if dd is not None and dd > best:
                best, at = dd, t
        assert same_float(got[k][0], best) and got[k][1] == at, k


def test_close_quantiles_within_rank_error(spark, odd):
    versions = bar_jobs.latest_versions(spark, odd)
    got = mon.approx_close_quantiles(versions).collect()
    closes = {}
    for r in versions.collect():
        if r["close"] is not None and not math.isnan(r["close"]):
            closes.setdefault(r["symbol"], []).append(r["close"])
    assert {r["symbol"] for r in got} == set(closes)
    for r in got:
        values = sorted(closes[r["symbol"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_trailing_window_spans_midnight_by_clock(spark):
    rows = [("X", "2026-01-05 23:30:00", 1.0), ("X", "2026-01-06 00:15:00", 3.0), ("X", "2026-01-06 00:31:00", None)]
    versions = spark.createDataFrame(rows, "symbol string, date string, close float").withColumn(
        "bar_time", br.bar_time("date")
    )
    got = [(r["n"], r["mean_close"]) for r in br.trailing_hour_mean_close(versions).orderBy("bar_time").collect()]
    assert got == [(1, 1.0), (2, 2.0), (1, 3.0)]


def test_upsert_matches_plain_merge_and_is_idempotent(spark, sf0001, scratch_dir):
    import pandas as pd

    from tickgate.plans import gate_jobs

    target = {(r["symbol"], r["bar_time"]): r["id"] for r in bar_jobs.latest_versions(spark, sf0001).collect()}
    source = gate_jobs.accepted_frame(spark, sf0001, with_arrival=True).withColumn("bar_time", br.bar_time("date")).toPandas()
    source = source[source["bar_time"].notna()].sort_values(["landing_batch", "arrived_at", "topic_part", "msg_offset"])
    newest = {(s, pd.Timestamp(t).to_pydatetime()): i for s, t, i in zip(source["symbol"], source["bar_time"], source["id"])}
    want = {k: (v, "kept") for k, v in target.items()}
    want.update({k: (v, "new") for k, v in newest.items()})
    path = f"{scratch_dir}/upsert"
    got = {(r["symbol"], r["bar_time"]): (r["id"], r["origin"]) for r in bar_jobs.accepted_bars_upsert(spark, sf0001, path).collect()}
    assert got == want
    bar_jobs.upsert_accepted(spark, path, gate_jobs.accepted_frame(spark, sf0001, with_arrival=True))
    again = {(r["symbol"], r["bar_time"]): (r["id"], r["origin"]) for r in spark.read.parquet(path).collect()}
    assert again == want


def test_price_spike_alerts(spark):
    # Made-up closes: a 10% jump, a 6% drop, a small move, a zero close that breaks the pair, and a new day.
    rows = [
        ("X", "2026-01-05 09:30:00", 100.0),
        ("X", "2026-01-05 09:35:00", 110.0),
        ("X", "2026-01-05 09:40:00", 103.4),
        ("X", "2026-01-05 09:45:00", 104.0),
        ("X", "2026-01-05 09:50:00", 0.0),
        ("X", "2026-01-05 09:55:00", 104.0),
        ("X", "2026-01-06 09:30:00", 200.0),
    ]
    versions = spark.createDataFrame(rows, "symbol string, date string, close float").withColumn("bar_time", br.bar_time("date"))
    got = [(str(r["bar_time"]), r["direction"]) for r in br.price_spike_alerts(versions).orderBy("bar_time").collect()]
    assert got == [("2026-01-05 09:35:00", "up"), ("2026-01-05 09:40:00", "down")]


def test_versions_start_where_prices_change(spark):
    day = "2026-02-03 10:00:00"
    loads = [(1, 5.0), (2, 5.0), (3, None), (4, None), (5, 5.0), (5, 5.0)]
    rows = [(f"id{at}", "ABC", day, 1.0, float("nan"), 1.0, close, at) for at, close in loads]
    loaded = spark.createDataFrame(rows, "id string, symbol string, date string, open float, high float, low float, close float, at int")
    history = br.version_history(loaded.withColumn("loaded_at", F.timestamp_seconds("at"))).orderBy("version")
    spans = history.select("version", F.unix_seconds("known_from"), F.unix_seconds("known_to"), "close").collect()
    assert [tuple(row) for row in spans] == [(1, 1, 3, 5.0), (2, 3, 5, None), (3, 5, None, 5.0)]


def test_equal_returns_have_no_correlation(spark):
    returns = spark.sql(
        """SELECT symbol, date_add(DATE'2026-02-02', d) AS day, date_add(DATE'2026-02-01', d) AS prev_day, CAST(ret AS DOUBLE) AS ret
        FROM VALUES ('A', 0, 0.1), ('A', 1, 0.2), ('B', 0, 0.3), ('B', 1, 0.1), ('C', 0, 0.5), ('C', 1, 0.5), ('D', 0, 0.5) t(symbol, d, ret)"""
    )
    found = {(r["symbol_a"], r["symbol_b"]): r["correlation"] for r in br.return_correlations(returns).collect()}
    assert set(found) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert math.isclose(found["A", "B"], -1.0) and found["A", "C"] is None and found["B", "C"] is None


def test_star_schema_holds_each_bar_once(spark, odd, scratch_dir):
    facts = bar_jobs.star_schema_load(spark, odd, scratch_dir)
    rows = facts.select("symbol", F.concat_ws(" ", F.col("day").cast("string"), "time_of_day").alias("at"), "close")
    versions = bar_jobs.latest_versions(spark, odd)
    assert rows_of(rows) == rows_of(versions.select("symbol", F.date_format("bar_time", "yyyy-MM-dd HH:mm:ss").alias("at"), "close"))
    analytics = spark.read.parquet(f"{scratch_dir}/fact_stock_analytics")
    assert rows_of(analytics) == rows_of(bar_jobs.history_symbol_averages(spark, odd))


def test_reconciliation_names_the_side_that_lacks_a_bar(spark):
    history = spark.sql("SELECT symbol, make_timestamp_ntz(2026, 2, 3, 10, m, 0) AS bar_time, CAST(c AS FLOAT) AS close FROM VALUES ('A', 0, 1.5), ('A', 5, 2.0) t(symbol, m, c)")
    quotes = spark.sql("SELECT symbol, make_timestamp_ntz(2026, 2, 3, 10, m, 0) AS bar_time, CAST(c AS DOUBLE) AS quote_close FROM VALUES ('A', 0, 1.25), ('a', 5, NULL) t(symbol, m, c)")
    rows = {(r["symbol"], r["bar_time"].minute): (r["status"], r["close_diff"]) for r in br.reconciled_with_quotes(history, quotes).collect()}
    assert rows == {("A", 0): ("both", 0.25), ("A", 5): ("history_only", None), ("a", 5): ("quotes_only", None)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_market_movers_equal_their_sql(spark, request, which):
    root = request.getfixturevalue(which)
    movers = bar_jobs.market_movers(spark, root)
    found = rows_of(movers)
    assert found and found == duck_rows(root, bar_jobs.MARKET_MOVERS_SQL, movers.columns)
