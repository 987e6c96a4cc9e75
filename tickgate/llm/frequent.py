"""Misra-Gries summaries: the frequent values of a column in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgate.llm.storage import saved


class FrequentValues:
    """A mergeable summary of at most `capacity` 64-bit values.

    Counts fall short by at most total / (capacity + 1), so every value above
    that share of the rows is present.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.values = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, values: np.ndarray) -> None:
        fresh, counts = np.unique(values, return_counts=True)
        merged, where = np.unique(np.concatenate([self.values, fresh]), return_inverse=True)
        totals = np.zeros(len(merged), np.int64)
        np.add.at(totals, where, np.concatenate([self.counts, counts]))
        if len(merged) > self.capacity:
            totals -= np.partition(totals, len(totals) - self.capacity - 1)[len(totals) - self.capacity - 1]
        self.values, self.counts = merged[totals > 0], totals[totals > 0]


def frequent_values(column: DataFrame, capacity: int) -> DataFrame:
    """At most `capacity` rows (value, at_least) of a one-column table of longs.

    Holds every value that makes up more than 2 / (capacity + 1) of the rows:
    each partition is summarised where it lies, and the summaries are added up.
    """
    name = column.columns[0]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, rows = FrequentValues(capacity), 0
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            rows += len(values)
            summary.add(values)
        yield pa.RecordBatch.from_pydict(
            {
                "value": pa.array([None, *summary.values.tolist()], pa.int64()),
                "at_least": pa.array([rows, *summary.counts.tolist()], pa.int64()),
            }
        )

    counts = column.select(F.col(name)).mapInArrow(summarise, "value long, at_least long").groupBy("value").agg(
        F.sum("at_least").alias("at_least")
    )
    return _above_share(counts, capacity)


def _above_share(counts: DataFrame, capacity: int) -> DataFrame:
    """Rows of (value, at_least) above the share that a summary guarantees; the row without a value holds the total."""
    counts = saved(counts, "frequent-values")
    total = counts.where("value is null").first()["at_least"]
    return counts.where(F.col("value").isNotNull() & (F.col("at_least") * (capacity + 1) > total))


def where_shared(table: DataFrame, value: str, owner: str) -> DataFrame:
    """Rows of the values that more than one owner has.

    Needs a column `ranked`, true for values known to be frequent: these count
    as shared, and their rows are spread instead of being brought together.
    Adds `rows`, how many rows the value has; null for values known to be frequent.
    """
    spread = F.when(F.col("ranked"), F.pmod(F.col(owner), F.lit(1024))).otherwise(F.lit(0))
    together = Window.partitionBy(value, "spread")
    several = F.min(owner).over(together) != F.max(owner).over(together)
    return (
        table.withColumn("spread", spread)
        .withColumn("several", F.col("ranked") | several)
        .withColumn("rows", F.when(~F.col("ranked"), F.count("*").over(together)))
        .where("several")
        .drop("spread", "several")
    )
