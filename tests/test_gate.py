"""The batch gate against a plain-Python gate, its laws, idempotent rewrites, and a known scenario."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import brute_decode
from tickgate.operators import checks as chk
from tickgate.operators import gate
from tickgate.operators import messages as msg
from tickgate.plans import gate_jobs
from tickgate.schemas import ACCEPTED_COLUMNS


def _lt(a, b):
    """a < b with NaN above every number and equal to itself; NULL compares as unknown (False)."""
    if a is None or b is None:
        return False
    if math.isnan(a):
        return False
    if math.isnan(b):
        return True
    return a < b


def brute_gate(root: str):
    raw = pd.read_parquet(f"{root}/bar_messages.parquet").drop_duplicates(["topic_part", "msg_offset"])
    tracked = pd.read_parquet(f"{root}/tracked_symbols.parquet")
    allow = {s.strip() for s, a in zip(tracked["symbol"], tracked["active"]) if a and s.strip()}
    batches = {}
    for r in raw.itertuples(index=False):
        b = batches.setdefault(r.landing_batch, {"received": 0, "kept": 0, **dict.fromkeys(chk.BAR_CHECK_NAMES, 0)})
        b["received"] += 1
        d = brute_decode(r.value)
        if d["symbol"] is None:
            continue
        b["kept"] += 1
        prices = [d[p] for p in ("open", "high", "low", "close")]
        b["date_not_null"] += d["date"] is None
        b["open_not_null"] += d["open"] is None
        b["close_not_null"] += d["close"] is None
        b["prices_positive"] += any(p is not None and p <= 0 for p in prices)
        b["high_gte_low"] += _lt(d["high"], d["low"])
        b["valid_symbols"] += d["symbol"] not in allow
    for b in batches.values():
        failed = [n for n in chk.BAR_CHECK_NAMES if b[n] > 0]
        b["outcome"] = "skipped" if b["kept"] == 0 else "blocked" if failed else "loaded"
        b["failed_checks"] = failed if b["outcome"] == "blocked" else []
    return batches


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_gate_matches_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute_gate(root)
    gates = {r["landing_batch"]: r for r in gate_jobs.batch_gate(spark, root).collect()}
    counts = {r["landing_batch"]: r for r in gate_jobs.batch_counts(spark, root).collect()}
    report = gate_jobs.suite_report(spark, root).collect()
    assert set(gates) == set(want) == set(counts)
    for b, w in want.items():
        assert gates[b]["outcome"] == w["outcome"], b
        assert list(gates[b]["failed_checks"]) == w["failed_checks"], b
        c = counts[b]
        assert (c["received"], c["kept"]) == (w["received"], w["kept"])
        assert c["received"] == c["loaded"] + c["blocked"] + c["dropped"]
    for r in report:
        w = want[r["landing_batch"]]
        assert r["total_rows"] == w["kept"] and r["failed_rows"] == w[r["check"]]
        assert r["message"] == "OK" if r["passed"] else r["message"].startswith(str(r["failed_rows"]))
    judged = {b for b, w in want.items() if w["kept"] > 0}
    assert {r["landing_batch"] for r in report} == judged
    assert len(report) == 7 * len(judged)


def test_row_fates_sum_to_records(spark, sf0001):
    fates = {r["fate"]: r for r in gate_jobs.row_fate_totals(spark, sf0001).collect()}
    records = gate_jobs.decode_messages(spark, sf0001).count()
    assert sum(f["records"] for f in fates.values()) == records
    assert set(fates) == {"dropped", "blocked", "loaded"}


def test_backfill_rewrite_replaces_rather_than_adds(spark, sf0001, scratch_dir):
    first = gate_jobs.gated_backfill_load(spark, sf0001, scratch_dir).count()
    again = gate_jobs.gated_backfill_load(spark, sf0001, scratch_dir)
    assert again.count() == first
    loaded = {b for b, w in brute_gate(sf0001).items() if w["outcome"] == "loaded"}
    assert {r["landing_batch"] for r in again.select("landing_batch").distinct().collect()} == loaded
    assert again.columns == list(ACCEPTED_COLUMNS)


def test_quarantine_lists_own_violations(spark, sf0001, scratch_dir):
    q = gate_jobs.blocked_batch_quarantine(spark, sf0001, scratch_dir).collect()
    blocked = {b: w for b, w in brute_gate(sf0001).items() if w["outcome"] == "blocked"}
    assert {r["landing_batch"] for r in q} == set(blocked)
    for r in q:
        assert list(r["batch_failed_checks"]) == blocked[r["landing_batch"]]["failed_checks"]
        assert set(r["own_violations"]) <= set(r["batch_failed_checks"])
    good = gate_jobs.blocked_good_bars(spark, sf0001).collect()
    for g in good:
        rows = [r for r in q if r["landing_batch"] == g["landing_batch"]]
        assert g["kept"] == len(rows)
        assert g["good_bars"] == sum(1 for r in rows if not r["own_violations"])


def derived_messages(spark, root: str):
    """Bars derived from the events table, with one fault kind per batch, sent as messages (made up for the test)."""
    ev = spark.read.parquet(f"{root}/events.parquet")
    e = F.col("event_id")
    batch = F.floor(e / 300).cast("long")
    o = (F.round(F.col("value") * 100).cast("long") + 100).alias("o")
    base = ev.select(e, batch.alias("b"), F.col("user_id"), o, F.col("ts"))
    base = base.withColumn("c", F.col("o") + F.col("user_id") % 21 - 10)
    base = base.withColumn("h", F.greatest("o", "c") + 5).withColumn("l", F.least("o", "c") - 5)
    fault = F.when(e % 300 < 2, F.col("b") % 10)
    sym = F.when(e % 3 == 0, "TSLA").when(e % 3 == 1, "MSFT").otherwise("GOOGL")
    minutes = (F.floor(e / 3) * 5).cast("int")
    date = F.date_format(
        F.lit("2024-01-01 00:00:00").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), minutes),
        "yyyy-MM-dd HH:mm:ss",
    )

    def price(c):
        return (F.col(c) / F.lit(100e0)).cast("float")

    bars = base.select(
        "event_id",
        "b",
        "ts",
        e.cast("string").alias("id"),
        F.when(fault == 1, None).when(fault == 7, "AAPL").otherwise(sym).alias("symbol"),
        F.when(fault == 2, None).otherwise(date).alias("date"),
        F.when(fault == 3, None).otherwise(price("o")).alias("open"),
        F.when(fault == 8, None).when(fault == 6, ((F.col("l") - 1) / F.lit(100e0)).cast("float")).otherwise(price("h")).alias("high"),
        F.when(fault == 5, F.lit(0.0).cast("float")).otherwise(price("l")).alias("low"),
        F.when(fault == 4, None).otherwise(price("c")).alias("close"),
    )
    return bars.select(
        F.lit(0).alias("topic_part"),
        F.col("event_id").alias("msg_offset"),
        F.col("b").alias("landing_batch"),
        F.col("ts").cast("timestamp").alias("arrived_at"),
        msg.encode_value().alias("value"),
    )


def test_derived_bars_scenario(spark, sf0001):
    messages = derived_messages(spark, sf0001)
    allow = spark.createDataFrame([("TSLA",), ("MSFT",), ("GOOGL",)], "symbol string")
    records = msg.decoded_records(messages)
    kept = msg.drop_unkeyed(records)
    judged = gate.batch_judgement(kept, allow, gate.received_counts(messages))
    outcomes = {r["landing_batch"]: r["outcome"] for r in judged.collect()}
    assert outcomes == {0: "loaded", 1: "loaded", 2: "blocked", 3: "blocked"}
    assert gate.gated_bars(kept, judged).count() == 598
    snapshot = {r["symbol"]: tuple(r[1:]) for r in gate.latest_snapshot(kept, judged).collect()}
    assert snapshot == {
        "GOOGL": (48.95, 49.0, 48.86, 48.92),
        "MSFT": (49.86, 49.91, 49.77, 49.83),
        "TSLA": (53.33, 53.38, 53.25, 53.3),
    }


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_single_pass_judgement_equals_shared_scan(spark, request, which):
    root = request.getfixturevalue(which)
    records = gate_jobs.records(spark, root)
    allow = chk.allow_list(spark.read.parquet(f"{root}/tracked_symbols.parquet"))
    one = gate.judge_records(records, allow)
    two = gate.batch_judgement(msg.drop_unkeyed(records), allow, gate.received_counts(records))
    cols = sorted(one.columns)
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, two.select(cols).collect()))


def test_recovered_bars_are_appended_once(spark, sf0001, scratch_dir):
    gate_jobs.gated_backfill_load(spark, sf0001, scratch_dir)
    accepted = f"{scratch_dir}/accepted_bars"
    before = spark.read.parquet(accepted).count()
    recovered = gate_jobs.blocked_bar_recovery(spark, sf0001, accepted).count()
    assert recovered > 0
    assert spark.read.parquet(accepted).count() == before + recovered
    assert gate_jobs.blocked_bar_recovery(spark, sf0001, accepted).count() == 0


def test_recovery_decodes_and_judges_the_messages_once(spark, sf0001, monkeypatch):
    calls = []
    for name in ("kept", "judge"):
        step = getattr(gate_jobs, name)
        monkeypatch.setattr(gate_jobs, name, lambda *args, _name=name, _step=step, **more: calls.append(_name) or _step(*args, **more))
    gate_jobs.blocked_bar_recovery(spark, sf0001)
    assert calls == ["kept", "judge"]


def test_snapshot_as_of_is_the_version_valid_then(spark, sf0001):
    history = gate_jobs.snapshot_history(spark, sf0001).collect()
    as_of = sorted({row["valid_from_batch"] for row in history})[1] + 1
    valid = [r for r in history if r["valid_from_batch"] <= as_of and (r["valid_to_batch"] is None or as_of < r["valid_to_batch"])]
    shown = gate_jobs.snapshot_as_of(spark, sf0001, as_of).collect()
    assert sorted((r["symbol"], r["from_batch"], r["avg_close"]) for r in shown) == sorted(
        (r["symbol"], r["valid_from_batch"], r["avg_close"]) for r in valid
    )
