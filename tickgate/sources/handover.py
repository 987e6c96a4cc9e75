"""Hand-over of whole landing batches from the job that writes them to the streams that read them.

A landing batch may lie in any number of files. Once all are written, its
writer leaves a completion record that names them. Streams read these records
rather than the files, so they always see a batch whole. A batch that gets
more files later gets a further record, and its readers take it anew.

A batch has a folder of its own, or shares one with the batches that were
written along with it. Batches that are completed together share one file of
records, so the number of files follows the number of writes, not of batches.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``files`` is NULL if all files of the folder count.
RECORD_SCHEMA = "landing_batch long, folder string, files array<string>, completed_ms long"


def records_path(path: str) -> str:
    return f"{path.rstrip('/')}-completed"


def batch_folder(number: int) -> str:
    return f"landing_batch={number}"


def _file_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Names of a folder's data files; None if there is no such folder."""
    try:
        return sorted(file.rsplit("/", 1)[1] for file in spark.read.schema("landing_batch long").parquet(folder).inputFiles())
    except AnalysisException:
        return None


def complete(spark: SparkSession, path: str, batches: Iterable[int]) -> None:
    """Record that these landing batches, each in its own folder, are complete with the files they have now.

    Batches without a folder get no record.
    """
    now = int(time.time() * 1000)
    folders = [(number, batch_folder(number)) for number in sorted(batches)]
    rows = [(number, folder, _file_names(spark, f"{path}/{folder}"), now) for number, folder in folders]
    rows = [row for row in rows if row[2] is not None]
    if rows:
        _record(spark.createDataFrame(rows, RECORD_SCHEMA), path)


def complete_together(batches: DataFrame, path: str, folder: str) -> None:
    """Record that a folder, which never changes again, holds all rows of these landing batches; some may have none."""
    now = F.lit(int(time.time() * 1000)).cast("long")
    nothing = F.lit(None).cast("array<string>")
    _record(batches.select("landing_batch", F.lit(folder).alias("folder"), nothing.alias("files"), now.alias("completed_ms")), path)


def _record(records: DataFrame, path: str) -> None:
    records.coalesce(1).write.mode("append").json(records_path(path))


def completed_batches(spark: SparkSession, path: str, batches_per_trigger: int | None = None) -> DataFrame:
    """The completion records of a table as a stream; by default a micro-batch takes all there are.

    Batches that were completed together count as one for ``batches_per_trigger``.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", "3650d")
    if batches_per_trigger:
        reader = reader.option("maxFilesPerTrigger", batches_per_trigger)
    return reader.json(records_path(path))


def latest_records(records: DataFrame) -> DataFrame:
    """The latest completion record of each landing batch."""
    record = F.max_by(F.struct("folder", "files", "completed_ms"), "completed_ms").alias("record")
    return records.groupBy("landing_batch").agg(record).select("landing_batch", "record.*")


def earlier_records(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The completion records of all landing batches from ``first`` to ``last``."""
    records = spark.read.schema(RECORD_SCHEMA).json(records_path(path))
    return records.where(F.col("landing_batch").between(first, last))


def read_completed(records: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """The rows of landing batches as their records, one for each batch, name them."""
    spark = records.sparkSession
    places = records.select("folder", "files").distinct().collect()
    paths = [f"{path}/{folder}{name}" for folder, files in places for name in ([""] if files is None else [f"/{file}" for file in files])]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    # A shared folder may also hold batches that were written again elsewhere.
    rows = rows.withColumn("folder", F.element_at(F.split("_metadata.file_path", "/"), -2))
    wanted = F.broadcast(records.select("landing_batch", "folder"))
    return rows.join(wanted, ["landing_batch", "folder"], "left_semi").select(schema.names)
