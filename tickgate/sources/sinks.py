"""Sinks for accepted bars, snapshots, reports and history.

Tables that jobs write are Parquet partitioned by a hash of the landing batch and
written with dynamic partition overwrite, so writing a batch again replaces it
instead of duplicating it. Tables that streams write only grow: each write adds
a folder, and a log names the write that counts for each landing batch. The
snapshot is replaced whole (static overwrite).
The database and message-bus writers are the same DataFrame writes pointed at
a JDBC table or a Kafka topic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.sources import handover

# Partitions that landing batches are spread over, and their column.
BUCKETS = 32
BUCKET = "batch_bucket"


def run_concurrently(writes: Sequence[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs from driver threads; re-raise the first failure."""
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; the others stay as they are.

    The REBALANCE hint groups rows by partition before the write: adaptive
    execution packs small partitions into few tasks and splits a hot one over
    several, so files are neither tiny nor one huge task per partition.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("landing_batch"), F.lit(BUCKETS)).cast("int"))


def write_batches(df: DataFrame, path: str) -> None:
    """Replace exactly the landing batches present in ``df``; the others stay as they are.

    The table is partitioned by a hash of the landing batch, as a folder for
    each batch would cost more than its rows where batches are small. The other
    batches of a partition are written again with those that are replaced.
    """
    rows = _with_bucket(df)
    try:
        table = df.sparkSession.read.parquet(path)
    except AnalysisException:  # nothing written yet
        table = None
    if table is not None:
        touched = rows.select(F.col(BUCKET).alias("_bucket")).distinct()
        replaced = df.select(F.col("landing_batch").alias("_batch")).distinct()
        others = table.join(touched, F.col(BUCKET).eqNullSafe(F.col("_bucket")), "left_semi")
        others = others.join(replaced, F.col("landing_batch").eqNullSafe(F.col("_batch")), "left_anti")
        # The write replaces folders that it reads; cut the lineage into the shared checkpoint folder first.
        rows = rows.unionByName(others).checkpoint(eager=True)
    write_partitions(rows, path, (BUCKET,))


def replace_batch(df: DataFrame | None, path: str, number: int, spark: SparkSession, schema: str) -> None:
    """Let ``df``, or nothing, be all that a table with a folder for each landing batch holds of this one."""
    rows = spark.createDataFrame([], schema) if df is None else df.select(*columns_of(schema))
    write_snapshot(rows.drop("landing_batch"), f"{path}/{handover.batch_folder(number)}")


def version_folder(written_ms: int) -> str:
    return f"written_ms={written_ms}"


def append_version(df: DataFrame, path: str, schema: str, written_ms: int) -> None:
    """Add the rows of some landing batches in a folder of their own, named by the time of this write.

    They count once a log names this time for their batches; see :func:`current_rows`.
    """
    df.select(*columns_of(schema)).write.parquet(f"{path}/{version_folder(written_ms)}")


def current_rows(spark: SparkSession, path: str, schema: str, log: DataFrame, writes: Sequence[int] | None = None) -> DataFrame:
    """What the write that ``log`` names for each landing batch (landing_batch, written_ms) left of it in a table.

    With ``writes`` only the folders of these writes are read.
    """
    table = read_table(spark, path, f"{schema}, written_ms long")
    if writes is not None:
        table = table.where(F.col("written_ms").isin(list(writes)))
    return table.join(log.select("landing_batch", "written_ms"), ["landing_batch", "written_ms"], "left_semi").select(*columns_of(schema))


def columns_of(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream writes; empty if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_records(log: DataFrame, key: str, order: str) -> DataFrame:
    """The record of each key that was appended last."""
    return log.groupBy(key).agg(F.max_by(F.struct(*log.columns), order).alias("record")).select("record.*")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landing batches back."""
    return spark.read.parquet(path).drop(BUCKET)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole table, even when ``df`` is empty."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_batches(df: DataFrame, path: str) -> None:
    """Add rows to a table of landing batches; what it holds stays."""
    _with_bucket(df).hint("rebalance", BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)


@dataclass(frozen=True)
class Database:
    """A database that receives the tables over JDBC. The caller gives the credentials in ``properties``."""

    url: str
    properties: dict[str, str]

    def append_missing(
        self, bars: DataFrame, table: str, batches: Iterable[int], key: Sequence[str] = ("topic_part", "msg_offset")
    ) -> None:
        """Append the bars of these landing batches that the table lacks, so that a repeated delivery adds nothing."""
        stored = bars.sparkSession.read.jdbc(self.url, table, properties=self.properties)
        known = stored.where(F.col("landing_batch").isin(list(batches))).select(*key)
        bars.join(known, list(key), "left_anti").write.jdbc(self.url, table, "append", self.properties)

    def replace(self, averages: DataFrame, table: str) -> None:
        """Replace the rows of a table and keep its definition."""
        averages.write.option("truncate", "true").jdbc(self.url, table, "overwrite", self.properties)
