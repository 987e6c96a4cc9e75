"""Benchmark decontamination: training documents that repeat passages of test items.

Every test item is cut into windows of 13 words. Any occurrence of a window of
L words covers one whole gram of (L + 1) // 2 words that starts at a multiple
of that number, so looking up only those grams of a document finds every
document that could hold a window. The grams and windows of the test items are
broadcast after their number is checked. The documents found are then compared
window by window, on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.storage import saved

WINDOW = 13
# Windows of test items that are broadcast at most; a larger benchmark is joined by an ordinary shuffle.
BROADCAST_WINDOWS = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Words of digits, a-z and non-ASCII characters, with A-Z in lower case; empty for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHERS, _UPPER.lower() + " " * len(_OTHERS))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _slices(words: Column, size: Column | int, step: Column | int, make) -> Column:
    """`make` of each run of `size` words that starts at every `step`-th word; null if there are fewer words."""
    size, step = (F.lit(value) if isinstance(value, int) else value for value in (size, step))
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1, step))
    return F.transform(starts, lambda start: make(F.slice(words, start, size), start))


def _passage(words: Column, _start: Column) -> Column:
    return F.array_join(words, " ")


def _hash(words: Column, _start: Column) -> Column:
    return F.xxhash64(words)


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the test items: length, text and the items that hold it.

    An item of fewer than `window` words is one window; one without words has none.
    """
    return (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .select("item_id", "length", F.explode(_slices(F.col("words"), F.col("length"), 1, _passage)).alias("passage"))
        .groupBy("length", "passage")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, how much of it repeats test items.

    Returns doc_id, text_key (a hash of the text), n_words, n_hit (words inside
    an occurrence of a window), items (sorted ids of the items with occurring
    windows) and contaminated: at least one word hit and at least a twentieth
    of all words. Null texts have no words; an empty benchmark hits nothing.
    """
    windows = saved(item_windows(benchmark, window), "item-windows")
    small = F.broadcast if windows.count() <= BROADCAST_WINDOWS else _as_is
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scanned = saved(_suspects(texts, windows, lengths, small), "scanned-documents")
    hits = _verified(texts, scanned.where("suspect"), windows, lengths, small)
    return (
        scanned.join(hits, scanned["doc_id"].eqNullSafe(hits["hit_id"]) & (scanned["text_key"] == hits["hit_key"]), "left")
        .select(
            "doc_id",
            "text_key",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def _as_is(table: DataFrame) -> DataFrame:
    return table


def _suspects(texts: DataFrame, windows: DataFrame, lengths: list[int], small) -> DataFrame:
    """Every document with its number of words, and whether one of its spaced grams occurs in a test item."""
    halves = sorted({(length + 1) // 2 for length in lengths})
    known = (
        windows.withColumn("half", F.expr("cast((length + 1) div 2 as int)"))
        .select(F.explode(_slices(F.split("passage", " "), F.col("half"), 1, _hash)).alias("gram"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    none = F.array().cast("array<bigint>")
    grams = F.concat(none, *[F.coalesce(_slices(F.col("words"), half, half, _hash), none) for half in halves])
    return (
        texts.select("doc_id", "text_key", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "text_key", "row", F.size("words").alias("n_words"), F.explode_outer(grams).alias("gram"))
        .join(small(known), "gram", "left")
        .groupBy("row", "doc_id", "text_key", "n_words")
        .agg(F.max(F.coalesce("known", F.lit(False))).alias("suspect"))
        .drop("row")
    )


def _verified(texts: DataFrame, suspects: DataFrame, windows: DataFrame, lengths: list[int], small) -> DataFrame:
    """Words hit and items found, for each distinct (doc_id, text) among the suspects that holds a window."""
    wanted = suspects.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    none = F.array().cast("array<struct<start:int,length:int,passage:string>>")
    found = [
        F.coalesce(
            _slices(
                F.col("words"),
                length,
                1,
                lambda words, start, length=length: F.struct(
                    start.alias("start"), F.lit(length).alias("length"), F.array_join(words, " ").alias("passage")
                ),
            ),
            none,
        )
        for length in lengths
    ]
    covered = F.transform("spans", lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1))
    return (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")))
        .select("hit_id", "hit_key", words_of(F.col("text")).alias("words"))
        .select("hit_id", "hit_key", F.explode(F.concat(none, *found)).alias("span"))
        .select("hit_id", "hit_key", "span.*")
        .join(small(windows), ["length", "passage"])
        .groupBy("hit_id", "hit_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.flatten(F.collect_set("items")).alias("items"))
        .select(
            "hit_id",
            "hit_key",
            F.size(F.array_distinct(F.flatten(covered))).alias("n_hit"),
            F.array_sort(F.array_distinct("items")).alias("items"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that do not repeat test items, columns unchanged."""
    bad = contamination(docs, benchmark, window).where("contaminated")
    bad = bad.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    return docs.join(
        bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_key"]), "left_anti"
    )
