"""Catalogue registration, the quality history of both suites, pass rates and failure streaks."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tests.test_gate import brute_gate
from tickgate.operators import history as hist
from tickgate.plans import gate_jobs
from tickgate.schemas import ANALYTICS_TABLE_FQN, STOCKS_TABLE_FQN
from tickgate.sources import tables


def test_register_inserts_only_missing_and_is_idempotent(spark, sf0001, scratch_dir):
    catalogue = tables.check_catalogue(spark, sf0001)
    existing = {r["case_fqn"] for r in catalogue.collect()}
    new = gate_jobs.check_catalogue_register(spark, sf0001, f"{scratch_dir}/cat")
    rows = new.collect()
    all_cases = {r["case_fqn"] for r in hist.suite_cases(spark).collect()}
    assert len(all_cases) == 10
    assert {r["case_fqn"] for r in rows} == all_cases - existing
    assert {r["display_name"] for r in rows if r["check_name"] == "high_gte_low"} <= {"High Gte Low"}
    appended = spark.read.parquet(f"{scratch_dir}/cat").select(catalogue.columns)
    assert hist.missing_cases(spark, catalogue.unionByName(appended)).count() == 0


def test_quality_history_rows(spark, sf0001, scratch_dir):
    first = gate_jobs.quality_history_publish(spark, sf0001, f"{scratch_dir}/h").count()
    rows = gate_jobs.quality_history_publish(spark, sf0001, f"{scratch_dir}/h").collect()
    assert len(rows) == first
    judged = {b for b, w in brute_gate(sf0001).items() if w["kept"] > 0}
    per_batch = collections.Counter(r["landing_batch"] for r in rows)
    assert set(per_batch) == judged and set(per_batch.values()) == {10}
    assert {r["table_fqn"] for r in rows} == {STOCKS_TABLE_FQN, ANALYTICS_TABLE_FQN}
    assert all(r["case_fqn"] == f"{r['table_fqn']}.{r['check']}" for r in rows)
    assert all((r["status"] == "Success") == (r["result"] == "OK") for r in rows)
    assert len({r["timestamp_ms"] for r in rows if r["landing_batch"] == min(judged)}) == 1


def test_pass_rates_and_streaks(spark, odd):
    want = brute_gate(odd)
    judged = sorted(b for b, w in want.items() if w["kept"] > 0)
    rates = {r["check"]: r for r in gate_jobs.check_pass_rates(spark, odd).where(F.col("case_fqn").startswith(STOCKS_TABLE_FQN)).collect()}
    streaks = {r["check"]: r for r in gate_jobs.check_failure_streaks(spark, odd).collect()}
    assert len(streaks) == 7
    for check, s in streaks.items():
        failed = [want[b][check] > 0 for b in judged]
        assert rates[check]["judged"] == len(judged) and rates[check]["failed"] == sum(failed)
        best, start, run = 0, None, 0
        for i, f in enumerate(failed):
            run = run + 1 if f else 0
            if run > best:
                best, start = run, i - run + 1
        assert s["longest"] == best
        if best:
            assert (s["streak_start"], s["streak_end"]) == (judged[start], judged[start + best - 1])
        else:
            assert s["streak_start"] is None and s["streak_end"] is None


def test_registering_again_adds_nothing(spark, scratch_dir):
    catalogue = spark.createDataFrame([], "case_fqn string")
    path = f"{scratch_dir}/catalogue"
    assert hist.register_missing(spark, catalogue, path).count() == 10
    assert hist.register_missing(spark, catalogue, path).count() == 0
    assert spark.read.parquet(path).count() == 10
