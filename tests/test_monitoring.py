"""Stream monitoring jobs against plain-Python counts over the whole tables, and sketch error bounds."""

from __future__ import annotations

import collections
import datetime
import math
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import brute_decode
from tickgate.operators import monitoring as mon
from tickgate.plans import gate_jobs

EXCHANGE = "America/New_York"


def kept_records(root):
    raw = pd.read_parquet(f"{root}/bar_messages.parquet").drop_duplicates(["topic_part", "msg_offset"])
    out = []
    for r in raw.itertuples(index=False):
        d = brute_decode(r.value)
        if d["symbol"] is not None:
            out.append({**d, "topic_part": r.topic_part, "msg_offset": r.msg_offset, "landing_batch": r.landing_batch, "arrived_at": r.arrived_at})
    return out


def bar_time_of(date):
    if date is None:
        return None
    head = date[:19]
    if len(head) >= 11 and head[10] == "T":
        head = head[:10] + " " + head[11:]
    try:
        return datetime.datetime.strptime(head, "%Y-%m-%d %H:%M:%S") if len(head) == 19 else None
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_approx_distinct_bars_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact, messages = collections.defaultdict(set), collections.Counter()
    for r in kept_records(root):
        if r["date"] is not None:
            exact[r["symbol"]].add(r["date"])
            messages[r["symbol"]] += 1
    got = {r["symbol"]: r for r in gate_jobs.approx_distinct_bars(spark, root).collect()}
    assert set(got) == set(exact)
    for s, dates in exact.items():
        n = len(dates)
        assert got[s]["messages"] == messages[s]
        if n <= 100:
            assert got[s]["distinct_bars"] == n
        else:
            assert abs(got[s]["distinct_bars"] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_heavy_symbols_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    counts = collections.Counter(r["symbol"] for r in kept_records(root))
    n = sum(counts.values())
    got = {r["symbol"]: r for r in gate_jobs.approx_heavy_symbols(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.02 * n:
            assert s in got
        if c < 0.01 * n:
            assert s not in got
    for s, r in got.items():
        assert abs(r["estimate"] - counts[s]) <= 0.005 * n
        assert math.isclose(r["share"], r["estimate"] / n)


def test_lateness_and_quantiles(spark, odd):
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(EXCHANGE)
    per_symbol, per_part = collections.defaultdict(list), collections.defaultdict(list)
    for r in kept_records(odd):
        t = bar_time_of(r["date"])
        if t is None:
            continue
        end = (t + datetime.timedelta(minutes=5)).replace(tzinfo=zone)
        late = (pd.Timestamp(r["arrived_at"]).to_pydatetime() - end).total_seconds()
        per_symbol[r["symbol"]].append(late)
        per_part[r["topic_part"]].append(late)
    got = {r["symbol"]: r for r in gate_jobs.arrival_lateness(spark, odd).collect()}
    assert set(got) == set(per_symbol)
    for s, v in per_symbol.items():
        assert got[s]["messages"] == len(v)
        assert got[s]["late"] == sum(1 for x in v if x > 3600)
        assert math.isclose(got[s]["max_lateness_s"], max(v), abs_tol=1e-5)
    for r in gate_jobs.approx_lateness_quantiles(spark, odd).collect():
        values = sorted(per_part[r["topic_part"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-5)]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1e-9


def test_message_duplicate_report(spark, odd):
    raw = pd.read_parquet(f"{odd}/bar_messages.parquet")
    records = raw.drop_duplicates(["topic_part", "msg_offset"])
    ordered = records.sort_values(["arrived_at", "topic_part", "msg_offset"])
    seen, retries = set(), collections.Counter()
    for r in ordered.itertuples(index=False):
        if r.value is None:
            continue
        if r.value in seen:
            retries[r.landing_batch] += 1
        seen.add(r.value)
    got = {r["landing_batch"]: r for r in gate_jobs.message_duplicate_report(spark, odd).collect()}
    assert set(got) == set(raw["landing_batch"])
    for b, r in got.items():
        rows = int((raw["landing_batch"] == b).sum())
        recs = int((records["landing_batch"] == b).sum())
        assert (r["rows"], r["records"], r["landed_copies"], r["retries"]) == (rows, recs, rows - recs, retries[b])


def test_bar_revisions(spark, odd):
    groups = collections.defaultdict(list)
    for r in kept_records(odd):
        t = bar_time_of(r["date"])
        if t is not None:
            groups[(r["symbol"], t)].append(r)

    def tup(r):
        return tuple("NaN" if isinstance(r[p], float) and math.isnan(r[p]) else r[p] for p in ("open", "high", "low", "close"))

    want = {}
    for k, rs in groups.items():
        versions = {tup(r) for r in rs}
        if len(versions) >= 2:
            order = sorted(rs, key=lambda r: (pd.Timestamp(r["arrived_at"]), r["topic_part"], r["msg_offset"]))
            want[k] = (len(versions), len(rs), order[0]["close"], order[-1]["close"])
    got = {(r["symbol"], r["bar_time"]): (r["versions"], r["messages"], r["first_close"], r["last_close"]) for r in gate_jobs.bar_revisions(spark, odd).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2]


def test_unknown_symbols_and_near_match(spark):
    # Made-up symbols: a full-width form, a padded one and a lower-case one of an allowed ticker.
    allow = spark.createDataFrame([("ABC",)], "symbol string")
    kept = spark.createDataFrame(
        [
            ("ＡＢＣ", 1, "2026-01-05 10:00:00"),
            (" abc", 2, "2026-01-05 11:00:00"),
            ("ABC", 2, "2026-01-05 11:00:00"),
            ("ZZZ", 3, "2026-01-05 12:00:00"),
            ("ZZZ", 3, "2026-01-05 13:00:00"),
        ],
        "symbol string, landing_batch long, arrived_at string",
    ).withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))
    got = {r["symbol"]: r for r in mon.unknown_symbols(kept, allow).collect()}
    assert set(got) == {"ＡＢＣ", " abc", "ZZZ"}
    assert got["ＡＢＣ"]["near_match"] == "ABC" and got[" abc"]["near_match"] == "ABC"
    assert got["ZZZ"]["near_match"] is None and got["ZZZ"]["bars"] == 2 and got["ZZZ"]["batches"] == 1
    assert unicodedata.normalize("NFKC", "ＡＢＣ") == "ABC"


def test_scorecard_matches_plain_python(spark, sf0001):
    tracked = pd.read_parquet(f"{sf0001}/tracked_symbols.parquet")
    allow = {s.strip() for s, a in zip(tracked["symbol"], tracked["active"]) if a and s.strip()}
    want = collections.defaultdict(collections.Counter)
    for r in kept_records(sf0001):
        c = want[r["symbol"]]
        c["bars"] += 1
        c["date_null"] += r["date"] is None
        c["open_null"] += r["open"] is None
        c["close_null"] += r["close"] is None
        c["non_positive"] += any(r[p] is not None and r[p] <= 0 for p in ("open", "high", "low", "close"))
        h, lo = r["high"], r["low"]
        c["high_below_low"] += h is not None and lo is not None and not math.isnan(h) and (math.isnan(lo) or h < lo)
        c["not_allowed"] += r["symbol"] not in allow
    got = {r["symbol"]: r.asDict() for r in gate_jobs.symbol_violation_scorecard(spark, sf0001).collect()}
    assert set(got) == set(want)
    for s, c in want.items():
        for k in ("bars", "date_null", "open_null", "close_null", "non_positive", "high_below_low", "not_allowed"):
            assert got[s][k] == c[k], (s, k)
