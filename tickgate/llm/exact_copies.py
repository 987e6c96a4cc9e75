"""Exact duplicates: texts that are equal once white space is deleted.

Digests that many rows share are found by a Misra-Gries summary. Their winning
rows, counted exactly, are few and are broadcast, so copies of them are settled
where they lie; all other digests go through an ordinary shuffle, in which no
group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.llm.frequent import frequent_values
from tickgate.llm.storage import saved

# Frequent digests that are broadcast at most; every other digest has under 2 / 1025 of the rows.
CAPACITY = 1024
WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in UTF-8; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _key(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _rank(*more: str) -> Column:
    """Orders the rows of a group: most code points first, then the smallest doc_id, nulls last."""
    return F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", *more)


def exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per document with the row of its group of equal texts that stays.

    Returns doc_id, keep_id (doc_id of the row that stays), group_size, kept and
    text_sha256. Null and empty texts are equal. Of rows repeated whole exactly
    one is kept. Other columns are ignored; an empty table gives no rows.
    """
    digests = saved(
        docs.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("points"),
            text_digest(F.col("text")).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    winners = _frequent_winners(digests, capacity)
    settled = digests.join(F.broadcast(winners), "text_sha256").withColumn("kept", F.col("row") == F.col("winner.row"))
    group = Window.partitionBy("text_sha256")
    others = (
        digests.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("winner", F.min(_rank("row")).over(group))
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("kept", F.col("row") == F.col("winner.row"))
    )
    columns = ["doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", "kept", "text_sha256"]
    return settled.select(*columns).unionAll(others.select(*columns))


def _frequent_winners(digests: DataFrame, capacity: int) -> DataFrame:
    """Exact winner and size of the frequent groups, at most `capacity` rows."""
    frequent = frequent_values(digests.select(_key(F.col("text_sha256")).alias("key")), capacity)
    found = (
        digests.withColumn("key", _key(F.col("text_sha256")))
        .join(F.broadcast(frequent.select(F.col("value").alias("key"))), "key", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(_rank("row")).alias("winner"), F.count("*").alias("group_size"))
    )
    return saved(found, "frequent-digests")


def drop_exact_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The documents without exact copies, columns unchanged; the same row of each group stays as in `exact_copies`."""
    columns = docs.columns
    keyed = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in columns]).alias("document"),
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("points"),
        text_digest(F.col("text")).alias("text_sha256"),
    )
    slim = saved(keyed.select("doc_id", "points", "text_sha256", F.lit(0).alias("row")), "text-digests")
    winners = F.broadcast(_frequent_winners(slim, capacity).select("text_sha256", "winner"))
    settled = (
        keyed.join(winners, "text_sha256")
        .where((F.col("points") == -F.col("winner.points")) & F.col("doc_id").eqNullSafe(F.col("winner.doc_id")))
        .groupBy("text_sha256")
        .agg(F.first("document").alias("document"))
    )
    order = Window.partitionBy("text_sha256").orderBy(F.desc("points"), F.asc_nulls_last("doc_id"))
    others = (
        keyed.join(winners, "text_sha256", "left_anti").withColumn("place", F.row_number().over(order)).where("place = 1")
    )
    return settled.select("document.*").unionAll(others.select("document.*"))
