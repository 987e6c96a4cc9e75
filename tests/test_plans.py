"""Physical plans: JVM-only gate, pruned scans, pushed filters, no single-partition windows."""

from __future__ import annotations

import pytest

from tickgate.plans import bar_jobs, gate_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize(
    "job",
    [gate_jobs.batch_gate, gate_jobs.suite_report, gate_jobs.batch_counts, gate_jobs.accepted_frame, gate_jobs.symbol_violation_scorecard],
)
def test_gate_jobs_stay_in_the_jvm_and_prune_columns(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    scans = scans_of(text, "bar_messages")
    assert scans
    for line in scans:
        assert "arrived_at" not in line, line
    for line in scans_of(text, "tracked_symbols"):
        pushed = line.split("PushedFilters: ")[1]
        assert "IsNotNull(active)" in pushed and "EqualTo(active,true)" in pushed
        assert "company" not in line and "exchange" not in line


@pytest.mark.parametrize(
    "job",
    [
        bar_jobs.trailing_hour_mean_close,
        bar_jobs.forward_filled_bars,
        bar_jobs.daily_close_returns,
        bar_jobs.realized_volatility,
        bar_jobs.intraday_drawdown,
        bar_jobs.ewma_close,
        bar_jobs.daily_ohlc,
        bar_jobs.hourly_ohlc,
        bar_jobs.history_symbol_averages,
    ],
)
def test_per_symbol_work_never_funnels_into_one_partition(spark, sf0001, job):
    assert "SinglePartition" not in plan(job(spark, sf0001))


def test_received_counts_read_positions_only(spark, sf0001):
    text = plan(gate_jobs.received(spark, sf0001))
    for line in scans_of(text, "bar_messages"):
        assert "value" not in line.split("ReadSchema")[-1], line


@pytest.mark.parametrize(
    "job",
    [gate_jobs.not_null_checks, gate_jobs.positive_price_check, gate_jobs.high_low_check, gate_jobs.summary_checks],
)
def test_checks_without_an_allow_list_read_the_messages_once(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert len(scans_of(text, "bar_messages")) == 1 and "Join" not in text
    assert not scans_of(text, "tracked_symbols")
