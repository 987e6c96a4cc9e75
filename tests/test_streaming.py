"""Streams over small landing folders built here: verdicts, restarts, late files, dedup, late rows and counts."""

from __future__ import annotations

import datetime
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tickgate.sources import handover
from tickgate.streaming import gated

DATE = "2024-03-09 10:00:00"
SCHEMA = pa.schema(
    [
        ("topic_part", pa.int32()),
        ("msg_offset", pa.int64()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)


def bar(symbol, o, h, lo, c, date=DATE, id_="x"):
    return json.dumps({"id": id_, "symbol": symbol, "date": date, "open": o, "high": h, "low": lo, "close": c})


class Landing:
    """A landing table written batch by batch, in any number of files."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.offset = 0

    def land(self, batch, values, files=1, name="part"):
        folder = os.path.join(self.root, f"landing_batch={batch}")
        os.makedirs(folder, exist_ok=True)
        now = datetime.datetime(2024, 3, 9, 15, tzinfo=datetime.timezone.utc)
        rows = [{"topic_part": 0, "msg_offset": self.offset + i, "arrived_at": now, "value": value} for i, value in enumerate(values)]
        self.offset += len(values)
        for part in range(files):
            pq.write_table(pa.Table.from_pylist(rows[part::files], schema=SCHEMA), os.path.join(folder, f"{name}-{part}.parquet"))
        handover.complete(self.spark, self.root, [batch])


@pytest.fixture()
def allow(spark):
    return spark.createDataFrame([("TSLA",), ("MSFT",), ("GOOGL",)], "symbol string")


@pytest.fixture()
def landing(spark, scratch_dir):
    return Landing(spark, os.path.join(scratch_dir, "landing"))


@pytest.fixture()
def paths(scratch_dir):
    return gated.GatedPaths(os.path.join(scratch_dir, "out"))


def loaded_batches(spark, paths):
    return {tuple(r) for r in gated.accepted_bars(spark, paths).groupBy("landing_batch").count().collect()}


def snapshot_symbols(spark, paths):
    return sorted(r["symbol"] for r in gated.snapshot(spark, paths).collect())


def outcomes(spark, paths):
    return {r["landing_batch"]: r["outcome"] for r in gated.batch_monitor(spark, paths).collect()}


def test_gated_sequence_restart_and_replay(spark, allow, landing, paths):
    landing.land(0, [bar(symbol, 20.0, 20.5, 19.0, 20.25) for symbol in ("GOOGL", "MSFT", "TSLA")])
    landing.land(1, [bar("GOOGL", 20.0, 20.5, 0.0, 20.25), bar("TSLA", 20.0, 20.5, 19.0, 20.25)])
    case2 = [bar("MSFT", 30.0, 31.0, 29.5, 30.5), bar(None, 30.0, 31.0, 29.5, 30.5)]
    landing.land(2, case2)
    # A batch of made-up junk: a truncated message, plain text and a JSON array.
    landing.land(3, ['{"symbol": "TSLA", "open"', "ping", "[]"])
    landing.land(4, [])
    gated.run_gated_stream(spark, landing.root, allow, paths)
    assert loaded_batches(spark, paths) == {(0, 3), (2, 1)}
    assert snapshot_symbols(spark, paths) == ["MSFT"]
    columns = ("received", "kept", "dropped", "loaded", "blocked", "outcome")
    monitor = {r["landing_batch"]: tuple(r[c] for c in columns) for r in gated.batch_monitor(spark, paths).collect()}
    assert monitor == {
        0: (3, 3, 0, 3, 0, "loaded"),
        1: (2, 2, 0, 0, 2, "blocked"),
        2: (2, 1, 1, 1, 0, "loaded"),
        3: (3, 0, 3, 0, 0, "skipped"),
    }
    history = gated.quality_history(spark, paths)
    assert sorted(r["landing_batch"] for r in history.select("landing_batch").distinct().collect()) == [0, 1, 2]
    assert history.count() == 30

    # Restart with nothing new: nothing is read again.
    gated.run_gated_stream(spark, landing.root, allow, paths)
    assert loaded_batches(spark, paths) == {(0, 3), (2, 1)}

    # Deliver batch 2 again (as after a crash between write and commit): no duplicates anywhere.
    landing.offset = 5
    landing.land(2, case2, name="replay")
    os.remove(os.path.join(landing.root, "landing_batch=2", "part-0.parquet"))
    handover.complete(spark, landing.root, [2])
    gated.run_gated_stream(spark, landing.root, allow, paths, batches_per_trigger=None)
    assert loaded_batches(spark, paths) == {(0, 3), (2, 1)}
    assert snapshot_symbols(spark, paths) == ["MSFT"]
    assert gated.quality_history(spark, paths).count() == 30


@pytest.mark.parametrize("files", [2, 10])
def test_late_files_change_only_their_batch(spark, allow, landing, paths, files):
    landing.land(0, [bar("TSLA", 5.0, 6.0 + part, 4.0, 5.0) for part in range(10)], files)
    landing.land(1, [bar("MSFT", 5.0, 6.0, 4.0, 5.0)] * 10, files)
    landing.land(2, [bar("GOOGL", 5.0, 6.0, 4.0, 5.0)] * 10, files)
    gated.run_gated_stream(spark, landing.root, allow, paths, quarantine=True)
    assert loaded_batches(spark, paths) == {(0, 10), (1, 10), (2, 10)}
    assert gated.quarantined_bars(spark, paths).count() == 0

    # After the end of the first run, a good file and one with a symbol that is not allowed.
    landing.land(0, [bar("MSFT", 5.0, 6.0, 4.0, 5.0)], name="late")
    landing.land(1, [bar("NOPE", 5.0, 6.0, 4.0, 5.0)], name="late")
    gated.run_gated_stream(spark, landing.root, allow, paths, quarantine=True)
    assert outcomes(spark, paths) == {0: "loaded", 1: "blocked", 2: "loaded"}
    assert loaded_batches(spark, paths) == {(0, 11), (2, 10)}
    assert {tuple(r) for r in gated.quarantined_bars(spark, paths).groupBy("landing_batch").count().collect()} == {(1, 11)}
    assert snapshot_symbols(spark, paths) == ["GOOGL"]

    # The newest batch turns bad: the averages of the one before it are current again.
    landing.land(2, [bar("GOOGL", -5.0, 6.0, 4.0, 5.0)], name="late")
    gated.run_gated_stream(spark, landing.root, allow, paths, quarantine=True)
    assert loaded_batches(spark, paths) == {(0, 11)}
    assert snapshot_symbols(spark, paths) == ["MSFT", "TSLA"]


def test_stream_takes_batches_that_land_while_it_runs(spark, allow, landing, paths):
    def wait_for(batches):
        give_up = time.time() + 120
        while loaded_batches(spark, paths) != batches and time.time() < give_up:
            time.sleep(0.5)
        assert loaded_batches(spark, paths) == batches

    def start():
        records = handover.completed_batches(spark, landing.root)
        return gated.start_gated_stream(records, allow, paths, landing.root, trigger={"processingTime": "200 milliseconds"})

    landing.land(0, [bar("TSLA", 1.0, 2.0, 0.5, 1.5)])
    query = start()
    wait_for({(0, 1)})
    landing.land(1, [bar("MSFT", 1.0, 2.0, 0.5, 1.5)] * 2, files=2)
    wait_for({(0, 1), (1, 2)})
    query.stop()
    landing.land(2, [bar("GOOGL", 1.0, 2.0, 0.5, 1.5)])
    query = start()
    wait_for({(0, 1), (1, 2), (2, 1)})
    query.stop()


class RecordedDatabase:
    """Stands in for a database and keeps what it is given."""

    def __init__(self):
        self.bars, self.averages = [], None

    def append_missing(self, bars, table, batches):
        self.bars += [(table, r["landing_batch"], r["symbol"]) for r in bars.collect()]

    def replace(self, averages, table):
        self.averages = (table, [r["symbol"] for r in averages.collect()])


def test_accepted_bars_and_averages_go_to_a_database(spark, allow, landing, paths):
    landing.land(0, [bar("TSLA", 1.0, 2.0, 0.5, 1.5)])
    landing.land(1, [bar("NOPE", 1.0, 2.0, 0.5, 1.5)])
    database = RecordedDatabase()
    gated.run_gated_stream(spark, landing.root, allow, paths, database=database)
    assert database.bars == [("stocks", 0, "TSLA")]
    assert database.averages == ("stock_analytics", ["TSLA"])


def test_resume_judges_only_pending_batches(spark, allow, landing, paths):
    for b in range(6):
        landing.land(b, [bar("TSLA", 1.0 + b, 2.0 + b, 0.5, 1.5)])
    # A made-up offsets log of a stopped run: batches 0, 1 and 3 committed, 4 planned but not committed.
    checkpoints = spark.createDataFrame(
        [(0, 0, 1, True), (1, 0, 2, True), (3, 0, 4, True), (4, 0, 5, False)],
        "landing_batch long, topic_part int, end_offset long, committed boolean",
    )
    gated.resume_gated_stream(spark, landing.root, checkpoints, allow, paths)
    assert loaded_batches(spark, paths) == {(2, 1), (4, 1), (5, 1)}
    assert outcomes(spark, paths) == {2: "loaded", 4: "loaded", 5: "loaded"}


def test_quarantine_keeps_blocked_bars_aside(spark, allow, landing, paths):
    landing.land(0, [bar("TSLA", -1.0, 2.0, 0.5, 1.5), bar("MSFT", 1.0, 2.0, 0.5, 1.5)])
    landing.land(1, [bar("MSFT", 1.0, 2.0, 0.5, 1.5)])
    gated.run_gated_stream(spark, landing.root, allow, paths, quarantine=True)
    q = {r["symbol"]: (list(r["batch_failed_checks"]), list(r["own_violations"])) for r in gated.quarantined_bars(spark, paths).collect()}
    assert q == {"TSLA": (["prices_positive"], ["prices_positive"]), "MSFT": (["prices_positive"], [])}
    assert loaded_batches(spark, paths) == {(1, 1)}


def test_results_do_not_depend_on_micro_batch_grouping(spark, allow, landing, scratch_dir):
    for b in range(6):
        rows = [bar("TSLA", 10.0 + b, 11.0 + b, 9.0 + b, 10.5 + b), bar("MSFT", 20.0, 21.0, 19.0, 20.5)]
        if b == 2:
            rows.append(bar("AAPL", 1.0, 2.0, 0.5, 1.5))
        if b == 4:
            rows = ["ping"]
        landing.land(b, rows)
    results = []
    for per_trigger in (1, None):
        paths = gated.GatedPaths(os.path.join(scratch_dir, f"out-{per_trigger}"))
        gated.run_gated_stream(spark, landing.root, allow, paths, per_trigger)
        tables = (gated.accepted_bars(spark, paths), gated.snapshot(spark, paths), gated.batch_monitor(spark, paths))
        results.append([sorted(tuple(r) for r in table.collect()) for table in tables])
    assert results[0] == results[1]
    assert [r[0] for r in results[0][1]] == ["MSFT", "TSLA"]


def test_live_stream_without_its_checkpoint_replaces_nothing(spark, allow, scratch_dir):
    root = os.path.join(scratch_dir, "live")
    os.makedirs(root)
    clock = time.time() - 100
    for i, value in enumerate([bar("TSLA", 1.0, 2.0, 0.5, 1.5), bar("AAPL", 1.0, 2.0, 0.5, 1.5), bar("MSFT", 3.0, 4.0, 2.5, 3.5)]):
        path = os.path.join(root, f"part-{i}.parquet")
        row = {"topic_part": 0, "msg_offset": i, "arrived_at": datetime.datetime(2024, 3, 9, tzinfo=datetime.timezone.utc), "value": value}
        pq.write_table(pa.Table.from_pylist([row], schema=SCHEMA), path)
        os.utime(path, (clock + i, clock + i))
    stream = spark.readStream.schema("topic_part int, msg_offset long, arrived_at timestamp, value string").option(
        "maxFilesPerTrigger", 1
    ).parquet(root)

    class NewCheckpoint(gated.GatedPaths):
        checkpoint = os.path.join(scratch_dir, "second-checkpoint")

    first = gated.GatedPaths(os.path.join(scratch_dir, "out"))
    gated.start_gated_stream(stream, allow, first).awaitTermination()
    assert outcomes(spark, first) == {0: "loaded", 1: "blocked", 2: "loaded"}
    assert snapshot_symbols(spark, first) == ["MSFT"]
    gated.start_gated_stream(stream, allow, NewCheckpoint(first.root)).awaitTermination()
    assert outcomes(spark, first) == {0: "loaded", 1: "blocked", 2: "loaded", 3: "loaded", 4: "blocked", 5: "loaded"}


def brute_dedup(batches):
    """The watermark rule in plain Python: per batch, greatest earlier bar time minus two hours."""
    seen_max, first, late = None, {}, []
    for b, rows in batches:
        mark = None if seen_max is None else seen_max - datetime.timedelta(hours=2)
        for r in sorted(rows, key=lambda r: (r["arrived_at"], r["msg_offset"])):
            t = r["bar_time"]
            if mark is not None and t < mark:
                late.append((r["msg_offset"], mark))
                continue
            first.setdefault((r["symbol"], t), (b, r["id"]))
        top = max(r["bar_time"] for r in rows)
        seen_max = top if seen_max is None else max(seen_max, top)
    return first, late


def land_accepted(spark, root, batch, rows, files):
    """Write accepted bars of a landing batch in several files and record it as complete."""
    folder = os.path.join(root, f"landing_batch={batch}")
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [("topic_part", pa.int32()), ("msg_offset", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC"))]
        + [(name, pa.string()) for name in ("id", "symbol", "date")]
        + [(name, pa.float32()) for name in ("open", "high", "low", "close")]
    )
    start = datetime.datetime(2026, 1, 6, tzinfo=datetime.timezone.utc)
    table = [
        {
            "topic_part": 0,
            "msg_offset": r["msg_offset"],
            "arrived_at": start + datetime.timedelta(seconds=r["arrived_at"]),
            "id": r["id"],
            "symbol": r["symbol"],
            "date": r["bar_time"].strftime("%Y-%m-%d %H:%M:%S"),
            **dict.fromkeys(("open", "high", "low", "close"), float(r["msg_offset"])),
        }
        for r in rows
    ]
    for part in range(files):
        name = f"part-{rows[0]['msg_offset']}-{part}.parquet"
        pq.write_table(pa.Table.from_pylist(table[part::files], schema=schema), os.path.join(folder, name))
    handover.complete(spark, root, [batch])
