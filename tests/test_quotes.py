"""Quote documents to accepted bars through both streams: whole fetches, any order, running streams, restarts."""

from __future__ import annotations

import json
import os
import time

import pytest
from tickgate.plans import gate_jobs
from tickgate.schemas import PAYLOAD_ROW_SCHEMA
from tickgate.sources.channels import MessageFolder
from tickgate.streaming import quotes

COLUMNS = ["fetch_id", "symbol", "date", "open", "high", "low", "close"]


def document(fetch_id, symbol, bars, price="2.0"):
    """A made-up quote document."""
    entries = {
        f"2026-02-03 10:{minute:02}:00": {"1. open": price, "2. high": "3.0", "3. low": "1.0", "4. close": "2.5"} for minute in range(bars)
    }
    body = json.dumps({"Meta Data": {"a": "x", "b": symbol}, "Time Series (5min)": entries})
    return (fetch_id, symbol, None, 200, body)


@pytest.fixture()
def allow(spark):
    return spark.createDataFrame([("ABC",), ("DEF",)], "symbol string")


def stream_of(spark, folder, files=1):
    return spark.readStream.schema(PAYLOAD_ROW_SCHEMA).option("maxFilesPerTrigger", files).parquet(folder)


def test_running_streams_take_later_documents_and_go_on_after_a_stop(spark, allow, scratch_dir):
    folder, paths = os.path.join(scratch_dir, "landing"), quotes.QuotePaths(os.path.join(scratch_dir, "out"))
    channel = MessageFolder(paths.messages)

    def land(*documents):
        spark.createDataFrame(documents, PAYLOAD_ROW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def start():
        often = {"processingTime": "200 milliseconds"}
        return quotes.start_sending(stream_of(spark, folder), channel, paths, often), quotes.start_judging(spark, channel, allow, paths, often)

    def wait_for(bars):
        give_up = time.time() + 120
        while time.time() < give_up and accepted() != bars:
            time.sleep(0.5)
        assert accepted() == bars

    def accepted():
        return {tuple(r) for r in quotes.accepted_bars(spark, paths).groupBy("fetch_id").count().collect()}

    land(document(1, "ABC", 3), document(2, "NOPE", 2))
    running = start()
    wait_for({(1, 3)})
    land(document(4, "DEF", 2), document(1, "ABC", 3), document(5, "DEF", 2, price="-1"))
    wait_for({(1, 3), (4, 2)})
    for query in running:
        query.stop()
    land(document(3, "ABC", 1))
    running = start()
    wait_for({(1, 3), (3, 1), (4, 2)})
    for query in running:
        query.stop()
    assert [r["symbol"] for r in quotes.snapshot(spark, paths).collect()] == ["DEF"]


def test_fetch_waits_for_all_its_messages(spark, allow, scratch_dir):
    paths = quotes.QuotePaths(os.path.join(scratch_dir, "out"))
    channel = MessageFolder(paths.messages)
    parsed = spark.createDataFrame([document(7, "ABC", 3)], PAYLOAD_ROW_SCHEMA)
    messages = quotes.fetch_messages(parsed).collect()
    # One message arrives twice before the last one does, and again at the end.
    for part, counts in (((0, 1), {}), ((1,), {}), ((2,), {7: 3}), ((0,), {7: 3})):
        spark.createDataFrame([messages[i] for i in part]).coalesce(1).write.mode("append").parquet(paths.messages)
        quotes.start_judging(spark, channel, allow, paths).awaitTermination()
        assert dict(map(tuple, quotes.accepted_bars(spark, paths).groupBy("fetch_id").count().collect())) == counts
