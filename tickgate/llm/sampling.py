"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 40


def bounded_sample(table: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows of the table, or all if it has fewer, chosen by a hash of the key; null keys are left out."""
    total = table.where(F.col(key).isNotNull()).count()
    share = min(1.0, rows / max(total, 1))
    return table.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_PARTS)) < int(share * _PARTS)).where(
        F.col(key).isNotNull()
    )
