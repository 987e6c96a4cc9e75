"""Message decoding, landed copies, unkeyed drops and the encode/decode round trip."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import PRICES, brute_decode, same_float
from tickgate.operators import messages as msg
from tickgate.plans import bar_jobs, gate_jobs
from tickgate.sources import tables

FIELDS = ("id", "symbol", "date") + PRICES


def decode_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return msg.decode_messages(df, keep=()).first().asDict()


# Messages made up for the test, including deliberately broken and mistyped ones.
@pytest.mark.parametrize(
    "value, expected",
    [
        ('{"symbol": "A", "open": 1.5, "extra": [1, 2]}', {"symbol": "A", "open": 1.5}),
        ('{"symbol": "A", "open": "1.5", "high": "x", "low": 2}', {"symbol": "A", "low": 2.0}),
        ('{"symbol": "A", "open": NaN, "high": Infinity, "low": -Infinity}', {"symbol": "A", "open": math.nan, "high": math.inf, "low": -math.inf}),
        ('{"symbol": "A", "open": 1e40, "close": 1e-50}', {"symbol": "A", "open": math.inf, "close": 0.0}),
        ('{"symbol": "A", "open": "NaN", "high": "Infinity"}', {"symbol": "A"}),
        ('{"Symbol": "A", "open": 1}', {"open": 1.0}),
        ('{"symbol": null, "date": "2024-01-01 10:00:00"}', {"date": "2024-01-01 10:00:00"}),
        ('{"symbol": " aé ", "open": {"x": 1}}', {"symbol": " aé "}),
        ('{"id": 12.50, "symbol": 1e3, "date": -7}', {"id": "12.5", "symbol": "1000.0", "date": "-7"}),
        ('{"id": 123456789012345678901234567890, "symbol": 1E400}', {"id": "123456789012345678901234567890", "symbol": "Infinity"}),
        ('{"x": {"id": 3}, "id": 4.0, "symbol": "A"}', {"id": "4.0", "symbol": "A"}),
        ('{"id": true, "symbol": {"a": 1}, "date": [1], "open": 2}', {"open": 2.0}),
        ('{"id": "a \\"id\\": 5", "symbol": "{A}"}', {"id": 'a "id": 5', "symbol": "{A}"}),
        ('{"symbol": "A"} tail', {}),
        ('{"symbol": "A"} {"symbol": "B"}', {}),
        ('{"symbol": "A"}] tail', {}),
        ('{"symbol": "A"},7]', {}),
        ('{"symbol": "A"},7],{}', {}),
        ('{"symbol": "A"},"x":{}', {}),
        ('{"x": {}, "symbol": "A"}}', {}),
        (' {"symbol": "A"}\n', {"symbol": "A"}),
        ("{}", {}),
        ('{"symbol": "A", "open": 1', {}),
        ("ping", {}),
        ('[{"symbol": "A"}]', {}),
        ("null", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_decode_cases(spark, value, expected):
    got = decode_one(spark, value)
    for f in FIELDS:
        want = expected.get(f)
        if isinstance(want, float):
            assert same_float(got[f], want), (f, got[f], want)
        else:
            assert got[f] == want, (f, got[f], want)


def _brute(messages_pdf):
    out = {}
    for r in messages_pdf.itertuples(index=False):
        out[(r.topic_part, r.msg_offset)] = (r.landing_batch, brute_decode(r.value))
    return out


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_decode_matches_brute_force_on_whole_table(spark, request, which):
    root = request.getfixturevalue(which)
    raw = tables.bar_messages(spark, root).toPandas()
    expected = _brute(raw)
    got = gate_jobs.decode_messages(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        batch, want = expected[(r["topic_part"], r["msg_offset"])]
        assert r["landing_batch"] == batch
        for f in FIELDS:
            if f in PRICES:
                assert same_float(r[f], want[f]), (r, f, want[f])
            else:
                assert r[f] == want[f], (r, f)


def test_drop_unkeyed_keeps_empty_symbols(spark):
    df = spark.createDataFrame(
        [(0, 0, 0, '{"symbol": ""}'), (0, 1, 0, '{"symbol": null}'), (0, 2, 0, "x"), (0, 3, 0, '{"symbol": "A"}')],
        "topic_part int, msg_offset long, landing_batch long, value string",
    )
    kept = sorted(r["symbol"] for r in msg.kept_bars(df).collect())
    assert kept == ["", "A"]


def test_landed_copies_count_once(spark):
    rows = [(1, 5, 0, '{"symbol": "A"}')] * 3 + [(1, 6, 0, '{"symbol": "A"}')]
    df = spark.createDataFrame(rows, "topic_part int, msg_offset long, landing_batch long, value string")
    assert msg.decoded_records(df).count() == 2


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_encode_then_decode_returns_the_same_fields(spark, request, which):
    root = request.getfixturevalue(which)
    encoded = bar_jobs.encode_bars(spark, root)
    decoded = [c.alias(f"d_{f}") for c, f in zip(msg.decode_bar(F.col("value")), FIELDS)]
    rows = encoded.select("*", *decoded).collect()
    assert len(rows) == tables.loaded_bars(spark, root).count()
    for r in rows:
        for f in FIELDS:
            if f in PRICES:
                assert same_float(r[f], r[f"d_{f}"], rel=0.0), (r, f)
            else:
                assert r[f] == r[f"d_{f}"]


def test_encoded_value_has_every_key_and_bare_nan(spark):
    df = spark.createDataFrame(
        [(None, "A", None, float("nan"), None, float("inf"), 1.5)], "id string, symbol string, date string, open float, high float, low float, close float"
    )
    value = msg.encode_bars(df).first()["value"]
    assert '"id":null' in value and '"date":null' in value and '"high":null' in value
    assert '"open":NaN' in value and '"low":Infinity' in value


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_record_is_kept_or_a_dead_letter(spark, request, which):
    root = request.getfixturevalue(which)
    letters = gate_jobs.dead_letter_messages(spark, root)
    dropped = {r["landing_batch"]: r["dropped"] for r in gate_jobs.batch_counts(spark, root).collect() if r["dropped"]}
    assert {r["landing_batch"]: r["count"] for r in letters.groupBy("landing_batch").count().collect()} == dropped


def test_reasons_of_dead_letters(spark):
    # Messages made up for the test.
    reasons = {
        None: "no_value", "": "not_json", "ping": "not_json", "null": "not_json", '[{"symbol": "A"}]': "not_json", "{ping}": "not_json",
        '{"open": 1': "not_json", '{"open": 1} x': "not_json", "{}": "no_symbol", '{"Symbol": "A"}': "no_symbol", '{"symbol": null}': "no_symbol",
        '{"symbol": [1], "open": NaN}': "no_symbol",
    }
    rows = [(0, i, 0, None, value) for i, value in enumerate(reasons)] + [(0, 99, 0, None, '{"symbol": ""}')]
    schema = "topic_part int, msg_offset long, landing_batch long, arrived_at timestamp, value string"
    found = msg.dead_letters(spark.createDataFrame(rows + rows[:3], schema)).collect()
    assert len(found) == len(reasons)
    assert {r["value"]: r["reason"] for r in found} == reasons
