"""Ordered scans over batch-level tables without a single-partition window.

A window with no PARTITION BY moves every row to one task. Batch-level tables
(one row per landing batch) grow with the stream, so ordered operations on
them are done in two levels: a window inside fixed-width buckets of the order
key, and a second, much smaller scan over one summary row per bucket. Every
task then holds at most one bucket, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _bucket(order_col: str, width: int):
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def dense_index(
    df: DataFrame,
    order_col: str,
    partition_cols: Sequence[str] = (),
    index_col: str = "idx",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add a 1-based position of each row in ``order_col`` order within ``partition_cols``.

    ``order_col`` must be a unique, integral key within each partition.
    """
    parts = list(partition_cols)
    b = "_seq_bucket"
    with_bucket = df.withColumn(b, _bucket(order_col, bucket_width))
    local = with_bucket.withColumn(
        "_seq_local", F.row_number().over(Window.partitionBy(*parts, b).orderBy(order_col))
    )
    sizes = with_bucket.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_seq_size"))
    offsets = sizes.withColumn(
        "_seq_offset",
        F.coalesce(
            F.sum("_seq_size").over(
                Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_seq_size")
    return (
        local.join(offsets, [*parts, b])
        .withColumn(index_col, (F.col("_seq_offset") + F.col("_seq_local")).cast("long"))
        .drop(b, "_seq_local", "_seq_offset")
    )


def max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the greatest ``value_col`` over all rows with a smaller ``order_col`` (NULL for none).

    ``order_col`` must be unique.
    """
    b = "_seq_bucket"
    with_bucket = df.withColumn(b, _bucket(order_col, bucket_width))
    local = with_bucket.withColumn(
        "_seq_local_max",
        F.max(value_col).over(Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)),
    )
    bucket_max = with_bucket.groupBy(b).agg(F.max(value_col).alias("_seq_bmax"))
    # One row per bucket: small by construction, so a global ordered scan is cheap here.
    earlier = bucket_max.withColumn(
        "_seq_prev_max",
        F.max("_seq_bmax").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_seq_bmax")
    return (
        local.join(earlier, b)
        .withColumn(out_col, F.greatest("_seq_local_max", "_seq_prev_max"))
        .drop(b, "_seq_local_max", "_seq_prev_max")
    )


def next_in_order(
    df: DataFrame,
    order_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the next greater ``order_col`` value of the table (NULL for the last). Keys must be unique."""
    indexed = dense_index(df, order_col, index_col="_seq_idx", bucket_width=bucket_width)
    following = indexed.select(
        (F.col("_seq_idx") - 1).alias("_seq_idx"), F.col(order_col).alias(out_col)
    )
    return indexed.join(following, "_seq_idx", "left").drop("_seq_idx")
