"""Quality checks on small bar tables built here, with exact counts and messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickgate.operators import checks as chk
from tickgate.schemas import BAR_DDL

DATE = "2024-03-09 10:00:00"


@pytest.fixture()
def allow(spark):
    return spark.createDataFrame([("TSLA",), ("MSFT",), ("GOOGL",)], "symbol string")


def bars(spark, rows):
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows, 1)], BAR_DDL)


def report(spark, allow, rows):
    got = chk.suite_report_of(bars(spark, rows), allow).orderBy("check_order").collect()
    return {r["check"]: (r["total_rows"], r["failed_rows"], r["passed"], r["message"]) for r in got}


def failing(spark, allow, rows):
    return {k for k, v in report(spark, allow, rows).items() if not v[2]}


# An ordinary bar, a bar without any movement, and one that opens at its low and closes at its high.
CLEAN = [
    ("TSLA", DATE, 21.0, 21.75, 20.5, 21.25),
    ("MSFT", "2024-03-11 09:30:00", 64.0, 64.0, 64.0, 64.0),
    ("GOOGL", "2024-03-11 15:55:00", 7.5, 8.0, 7.5, 8.0),
]


def test_clean_bars_pass_in_suite_order(spark, allow):
    rep = report(spark, allow, CLEAN)
    assert list(rep) == list(chk.BAR_CHECK_NAMES)
    assert all(v == (3, 0, True, "OK") for v in rep.values())


def test_one_batch_counts_every_problem_on_its_own(spark, allow):
    rows = [
        *CLEAN,
        (None, DATE, 3.0, 4.0, 2.0, 3.5),  # no symbol, which is not an unexpected one
        (None, None, 3.0, 4.0, 2.0, None),  # no symbol, date or close
        ("MSFT", DATE, 0.0, 4.0, -1.0, 3.5),  # two bad prices are one bad row
        ("GOOGL", DATE, 3.0, 2.0, 2.5, 3.5),  # range upside down
        ("tsla", DATE, 3.0, 4.0, 2.0, 3.5),  # letter case matters
        ("ZZZ", DATE, None, 4.0, 2.0, 3.5),  # unexpected symbol without an open
    ]
    rep = report(spark, allow, rows)
    assert {name: failed for name, (_, failed, _, _) in rep.items()} == {
        "symbol_not_null": 2,
        "date_not_null": 1,
        "open_not_null": 1,
        "close_not_null": 1,
        "prices_positive": 1,
        "high_gte_low": 1,
        "valid_symbols": 2,
    }
    assert {total for total, _, _, _ in rep.values()} == {9}
    assert rep["symbol_not_null"][3] == "2 null values found in 'symbol'"
    assert rep["prices_positive"][3] == "1 rows with non-positive prices found"
    assert rep["high_gte_low"][3] == "1 rows where high < low (invalid price range)"
    assert rep["valid_symbols"][3] == "2 rows with unexpected stock symbols"


BASE = ("TSLA", DATE, 10.0, 12.0, 9.0, 11.0)
NAN = float("nan")


def with_(**kw):
    d = dict(zip(("symbol", "date", "open", "high", "low", "close"), BASE))
    d.update(kw)
    return (d["symbol"], d["date"], d["open"], d["high"], d["low"], d["close"])


@pytest.mark.parametrize(
    "row, expected",
    [
        (with_(high=None), set()),
        (with_(low=None), set()),
        (with_(open=None, low=-1.0), {"open_not_null", "prices_positive"}),
        (with_(open=0.0), {"prices_positive"}),
        (with_(open=-1.0, high=-1.0, low=-1.0, close=-1.0), {"prices_positive"}),
        (with_(open=10.0, high=10.0, low=10.0, close=10.0), set()),
        (with_(open=50.0), set()),
        (with_(open=NAN), set()),
        (with_(high=NAN), set()),
        (with_(low=NAN), {"high_gte_low"}),
        (with_(symbol="tsla"), {"valid_symbols"}),
        (with_(symbol=""), {"valid_symbols"}),
        (with_(symbol="TSLA "), {"valid_symbols"}),
        (with_(date="junk"), set()),
        (with_(open=0.004, high=0.004, low=0.004, close=0.004), set()),
        (with_(open=float("-inf")), {"prices_positive"}),
        (with_(open=float("inf")), set()),
    ],
)
def test_edge_cases(spark, allow, row, expected):
    assert failing(spark, allow, [row]) == expected


def test_all_negative_counts_once(spark, allow):
    rep = report(spark, allow, [with_(open=-1.0, high=-1.0, low=-1.0, close=-1.0)])
    assert rep["prices_positive"][1] == 1


def test_summary_checks(spark):
    averages = spark.createDataFrame(
        [("TSLA", 0.0, 1.0), ("MSFT", NAN, -2.0), ("GOOGL", None, None), ("AMZN", 3.0, 0.0)],
        "symbol string, avg_close double, avg_open double",
    )
    got = {r["check"]: (r["total_rows"], r["failed_rows"], r["message"]) for r in chk.summary_report_of(averages).collect()}
    assert got == {
        "symbol_not_null": (4, 0, "OK"),
        "avg_close_positive": (4, 1, "1 rows with non-positive avg_close"),
        "avg_open_positive": (4, 2, "2 rows with non-positive avg_open"),
    }


def test_allow_list_trims_drops_inactive_and_rejects_empty(spark):
    tracked = spark.createDataFrame(
        [(" ABC", True), ("DEF ", True), ("GHI", False), ("   ", True), ("abc", True)], "symbol string, active boolean"
    )
    got = sorted(r["symbol"] for r in chk.allow_list(tracked).collect())
    assert got == ["ABC", "DEF", "abc"]
    with pytest.raises(ValueError):
        chk.require_nonempty(chk.allow_list(tracked.where(F.lit(False))))


def test_report_is_independent_of_partitioning(spark, allow):
    rows = [with_(symbol=s, open=o) for s in ("TSLA", "AAPL", None) for o in (1.0, -1.0, None)] * 5
    df = bars(spark, rows)
    a = sorted(chk.suite_report_of(df, allow).collect())
    b = sorted(chk.suite_report_of(df.repartition(7).orderBy(F.rand(3)), allow).collect())
    assert a == b
