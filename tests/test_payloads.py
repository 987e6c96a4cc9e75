"""Quote documents: ticker by position, flattening, rejects, and bar messages that decode back."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickgate.plans import payload_jobs
from tickgate.schemas import PAYLOAD_ROW_SCHEMA

# A made-up quote document in the service's layout; metadata keys and the fifth price key are invented.
SAMPLE = {
    "Meta Data": {"1. about": "intraday", "2. ticker": "TSLA"},
    "Time Series (5min)": {
        "2024-03-09 10:05:00": {"1. open": "11.00", "2. high": "13.00", "3. low": "10.50", "4. close": "12.25", "5. extra": "7"},
        "2024-03-09 10:00:00": {"1. open": "10.00", "2. high": "12.00", "3. low": "9.00", "4. close": "11.00"},
    },
}

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def payloads(spark, bodies, requested="TSLA"):
    rows = [(i, requested, None, 200, b) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA)


def test_ingest_over_whole_table_counts_every_entry_once_per_fetch(spark, odd):
    raw = pd.read_parquet(f"{odd}/quote_payloads.parquet").drop_duplicates("fetch_id")
    entries = 0
    for body in raw["body"]:
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            continue
        series = doc.get("Time Series (5min)") if isinstance(doc, dict) else None
        if isinstance(series, dict) and all(isinstance(v, dict) for v in series.values()):
            entries += len(series)
    got = payload_jobs.quote_payload_ingest(spark, odd)
    assert got.count() == entries
    assert got.select("fetch_id", "date").distinct().count() == entries
    assert got.where(F.col("id").isNull()).count() == 0


def test_ingest_writes_once_and_counts_rejects(spark, odd, scratch_dir):
    out = f"{scratch_dir}/ingest"
    first = sorted(payload_jobs.quote_payload_ingest(spark, odd, out).select("fetch_id", "date", "id").collect())
    again = sorted(spark.read.parquet(f"{out}/messages").select("fetch_id", "date", "id").collect())
    assert first == again
    counts = spark.read.parquet(f"{out}/ingest_counts").first()
    rejects = payload_jobs.payload_rejects(spark, odd).collect()
    assert counts["fetches"] == len(rejects)
    assert counts["fetches_without_bars"] == sum(1 for r in rejects if r["bars"] == 0)
    assert counts["bad_price_entries"] == sum(r["bad_prices"] for r in rejects)


def test_daily_vwap_matches_a_plain_reading(spark, odd, sf0001):
    for root in (odd, sf0001):
        latest = {}
        for row in pd.read_parquet(f"{root}/quote_payloads.parquet").itertuples():
            try:
                doc = json.loads(row.body) if row.body is not None else None
            except ValueError:
                continue
            names = list(doc["Meta Data"].values()) if isinstance(doc, dict) and isinstance(doc.get("Meta Data"), dict) else []
            series = doc.get("Time Series (5min)") if isinstance(doc, dict) else None
            if len(names) < 2 or not isinstance(series, dict):
                continue
            for date, entry in series.items():
                texts = [entry.get(key, "") for key in ("2. high", "3. low", "4. close")]
                if not all(re.fullmatch(r"[0-9]+([.][0-9]+)?", text) and float(text) > 0 for text in texts) or not entry.get("5. volume", "").isdigit():
                    continue
                key, order = (names[1], date), (row.fetched_at, row.fetch_id)
                if key not in latest or order >= latest[key][0]:
                    latest[key] = (order, sum(map(float, texts)) / 3, int(entry["5. volume"]))
        days = {}
        for (symbol, date), (_order, price, volume) in latest.items():
            days.setdefault((symbol, date[:10]), []).append((price, volume))
        found = {(r["symbol"], str(r["day"])): (r["bars"], r["vwap"]) for r in payload_jobs.daily_vwap(spark, root).collect()}
        assert found.keys() == days.keys() and days
        for key, bars in days.items():
            total = sum(volume for _price, volume in bars)
            assert found[key][0] == len(bars)
            assert found[key][1] == (pytest.approx(sum(price * volume for price, volume in bars) / total) if total else None)
