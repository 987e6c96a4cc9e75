"""Brute-force references and comparison helpers for the tests."""

from __future__ import annotations

import datetime
import json
import math

import duckdb
import numpy as np

TABLES = ("bar_messages", "stream_checkpoints", "quote_payloads", "tracked_symbols", "loaded_bars", "check_catalogue")
PRICES = ("open", "high", "low", "close")


class Number(str):
    """A JSON number as written."""


def brute_decode(value):
    """Decode one message value in plain Python, following the bar decoding rules."""
    empty = dict.fromkeys(("id", "symbol", "date") + PRICES)
    if value is None:
        return empty
    try:
        obj = json.loads(value, parse_float=Number, parse_int=Number)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for k in ("id", "symbol", "date"):
        v = obj.get(k)
        fraction = isinstance(v, Number) and not v.lstrip("-").isdigit()
        out[k] = str(float(v)) if fraction else str(v) if isinstance(v, str) else None
    for k in PRICES:
        v = obj.get(k)
        with np.errstate(over="ignore"):
            out[k] = float(np.float32(float(v))) if isinstance(v, (float, Number)) else None
    return out


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows_of(df, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str, cols, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    got = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted((tuple(norm(x, digits) for x in r) for r in got), key=_key)


def same_float(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
