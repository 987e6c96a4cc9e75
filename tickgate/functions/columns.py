"""Column expressions shared by the jobs; all built-in and JVM-side."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickgate.schemas import PRICES

# Functions here run in Python workers; ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def bar_time(date: Column | str = "date") -> Column:
    """Bar time from the bar's date text, as a zone-less timestamp.

    Takes the first 19 characters, reads a 'T' at position 11 as a space, and
    parses 'yyyy-MM-dd HH:mm:ss' in exchange-local time. Text that does not
    fit the pattern, or names an impossible date, gives NULL.
    """
    d = F.col(date) if isinstance(date, str) else date
    head = F.substring(d, 1, 19)
    head = F.when(F.substring(head, 11, 1) == "T", F.overlay(head, F.lit(" "), 11, 1)).otherwise(head)
    ok = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$")

    def part(start: int, length: int) -> Column:
        return F.substring(head, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(ok, parsed)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, independent of the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), t)


def local_to_utc_micros(ts: Column | str, zone: str) -> Column:
    """Epoch microseconds of a wall-clock time read in ``zone``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return epoch_micros_ntz(F.convert_timezone(F.lit(zone), F.lit("UTC"), t))


def round2(c: Column) -> Column:
    """Round half away from zero to 2 places, judged on the shortest decimal text (1.005 gives 1.01)."""
    return F.round(c, 2)


def rounded_averages(prefix: str = "avg_") -> list[Column]:
    """The four rounded price averages, NULLs skipped, from the 32-bit values."""
    return [round2(F.avg(p)).alias(f"{prefix}{p}") for p in PRICES]


def display_name(name: Column) -> Column:
    """Catalogue display name: underscores become spaces and each word is capitalised."""
    return F.initcap(F.regexp_replace(name, "_", " "))


def content_id(symbol: Column | str = "symbol", date: Column | str = "date") -> Column:
    """Lowercase hex SHA-256 of symbol, one U+001F separator, and date; NULL if either is NULL."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    d = F.col(date) if isinstance(date, str) else date
    return F.sha2(F.concat(s, F.lit("\u001f"), d), 256)


def non_empty_array(*items: Column) -> Column:
    """An array of the non-NULL items, in the given order."""
    return F.filter(F.array(*items), lambda x: x.isNotNull())


@F.pandas_udf(T.StringType())
def fold_symbol(s):
    """Unicode compatibility folding (NFKC), trimming and upper-casing of symbol text.

    Runs on small, already aggregated inputs (one row per distinct symbol).
    """
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip().upper())
