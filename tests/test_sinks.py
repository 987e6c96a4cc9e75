"""Tables of landing batches: replacing some batches, and a number of folders that doesn't follow that of the batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickgate.sources import handover, sinks


def test_many_small_batches_share_folders_and_are_replaced_alone(spark, scratch_dir):
    path = f"{scratch_dir}/bars"
    first = spark.range(0, 30000, 100).select(F.col("id").alias("landing_batch"), F.lit("old").alias("value"))
    sinks.write_batches(first, path)
    assert len([name for name in os.listdir(path) if "=" in name]) <= sinks.BUCKETS
    sinks.write_batches(spark.createDataFrame([(500, "new"), (500, "new"), (99999, "new")], first.schema), path)
    sinks.append_batches(spark.createDataFrame([(700, "more")], first.schema), path)
    table = sinks.read_batches(spark, path)
    assert table.columns == ["landing_batch", "value"]
    assert table.count() == 300 + 1 + 1 + 1
    changed = table.where("value <> 'old' or landing_batch in (500, 700)")
    assert sorted(map(tuple, changed.collect())) == [(500, "new"), (500, "new"), (700, "more"), (700, "old"), (99999, "new")]


def test_batches_completed_together_are_read_from_the_folder_that_counts(spark, scratch_dir):
    path, schema = f"{scratch_dir}/bars", "landing_batch long, value string"
    for written, rows in ((1, [(0, "a"), (1, "b"), (2, "c")]), (2, [(1, "again")])):
        batches = spark.createDataFrame(rows, schema)
        sinks.append_version(batches, path, schema, written)
        handover.complete_together(batches, path, sinks.version_folder(written))
    assert len([name for name in os.listdir(handover.records_path(path)) if name.endswith(".json")]) == 2
    records = handover.latest_records(handover.earlier_records(spark, path, 0, 1))
    rows = handover.read_completed(records, path, batches.schema)
    assert sorted(map(tuple, rows.collect())) == [(0, "a"), (1, "again")]
