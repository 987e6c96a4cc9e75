"""Language identification by fusing evidence from the text and from where it was found.

The text speaks through a byte-trigram model of each language, fitted on texts
with a declared language. Its likelihood is multiplied with that of the
declared language and with a prior of the host. Host priors are smoothed
towards those of the address suffix, and these towards the whole corpus; all
are counts by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.storage import saved
from tickgate.llm.words import in_chunks

BUCKETS = 1 << 16
_PARTS = 1 << 40
# Labelled texts of each language that the trigram model is fitted on, about and at most.
FIT_TEXTS = 2_000
# Trigrams overlap, so a text counts as at most this many independent ones.
INDEPENDENT = 60.0
# How often a declared language is right, and the rows that a prior above weighs as much as.
DECLARED_RIGHT = 0.9
PRIOR_ROWS = 20.0
# Documents whose best language is less probable than this are not identified.
LEAST_POSTERIOR = 0.5

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
# Digits, punctuation and white space all look alike, so only letters tell languages apart.
_LOWER[[code for code in range(128) if not chr(code).isalpha()]] = 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, and where each text starts and ends; trigrams without a letter are -1."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    codes = _LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    bounds = offsets.astype(np.int64) - int(offsets[0])
    after = np.append(codes[1:], [32]).astype(np.uint32)
    later = np.append(codes[2:], [32, 32])[: len(codes)].astype(np.uint32)
    ends = bounds[1:][np.diff(bounds) > 0]
    after[ends - 1] = later[ends - 1] = 32
    later[np.maximum(ends - 2, 0)] = 32
    packed = codes << np.uint32(16) | after << np.uint32(8) | later
    buckets = ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    buckets[packed == 0x202020] = -1
    return buckets, bounds


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in in_chunks(batches):
        buckets, bounds = _trigrams(batch.column("text"))
        for place, name in enumerate(batch.column("declared").to_pylist()):
            own = buckets[bounds[place] : bounds[place + 1]]
            totals.setdefault(name, np.zeros(BUCKETS, np.int64))
            totals[name] += np.bincount(own[own >= 0], minlength=BUCKETS)
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"declared": pa.array([name] * len(used), pa.string()), "bucket": pa.array(used), "seen": pa.array(counts[used])}
        )


def _sample_by_language(texts: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` texts of each declared language, or all if it has fewer, chosen by a hash of the key."""
    languages = saved(texts.where("declared is not null").groupBy("declared").agg(F.count("*").alias("labelled")), "languages")
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_PARTS)) / F.lit(float(_PARTS))
    return texts.join(F.broadcast(languages), "declared").where(draw * F.col("labelled") < rows).select("text", "declared")


def fit_trigrams(texts: DataFrame, key: str, rows: int = FIT_TEXTS) -> tuple[list[str], np.ndarray]:
    """Every declared language and the log-probability of each trigram bucket in it.

    `texts` has the columns key, text and declared. Each language is fitted on a
    sample of about `rows` of its texts, so a rare one is known as well.
    """
    counts = (
        _sample_by_language(texts.select(key, "text", "declared"), key, rows)
        .mapInArrow(_count_trigrams, "declared string, bucket long, seen long")
        .groupBy("declared", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("declared")
        .agg(F.collect_list("bucket").alias("buckets"), F.collect_list("seen").alias("seen"))
    )
    learned = saved(counts, "trigram-counts").orderBy("declared").toPandas()
    model = np.full((BUCKETS, len(learned)), 0.5)
    for place, (buckets, seen) in enumerate(zip(learned["buckets"], learned["seen"], strict=True)):
        model[np.asarray(buckets), place] += np.asarray(seen)
    return learned["declared"].tolist(), np.log(model / model.sum(axis=0)).astype(np.float32)


def _score(model: np.ndarray, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            buckets, bounds = _trigrams(batch.column("text"))
            seen = np.concatenate([[0], np.cumsum(buckets >= 0)])
            counts = seen[bounds[1:]] - seen[bounds[:-1]]
            scores = np.zeros((len(counts), model.shape[1]))
            for place in range(model.shape[1]):
                sums = np.concatenate([[0.0], np.cumsum(np.where(buckets >= 0, model[buckets, place], 0.0), dtype=np.float64)])
                scores[:, place] = sums[bounds[1:]] - sums[bounds[:-1]]
            scores *= (np.minimum(counts, INDEPENDENT) / np.maximum(counts, 1))[:, None]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in columns], pa.array(counts), pa.array(list(scores), pa.list_(pa.float64()))],
                [*columns, "trigrams", "scores"],
            )

    return run


def identify(texts: DataFrame, key: str, fit_on: DataFrame | None = None) -> DataFrame:
    """One row per text with its language.

    `texts` has the key columns first, then text, declared, host and suffix; any
    of them may be null. The trigram model is fitted on `fit_on`, or on the
    texts themselves. Returns the keys, declared, language, posterior and
    identified. Texts without letters are not identified; nor is any text when
    none has a declared language.
    """
    names, model = fit_trigrams(fit_on if fit_on is not None else texts, key)
    slim = [name for name in texts.columns if name != "text"]
    kinds = dict(texts.dtypes)
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in slim) + ", trigrams long, scores array<double>"
    scored = saved(texts.select(*slim, "text").mapInArrow(_score(model, slim), schema), "language-scores")
    if not names:
        return scored.select(
            *slim[:-2], F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("posterior"), F.lit(False).alias("identified")
        )
    languages = F.array(*[F.lit(name) for name in names])
    priors = _host_priors(scored, names)
    declared = [
        F.when(F.col("declared").isNull() | ~F.array_contains(languages, F.col("declared")), 0.0)
        .when(F.col("declared") == name, float(np.log(DECLARED_RIGHT)))
        .otherwise(float(np.log((1 - DECLARED_RIGHT) / max(len(names) - 1, 1))))
        for name in names
    ]
    fused = F.array(*[F.col("scores")[k] + declared[k] + F.log(F.col("prior")[k]) for k in range(len(names))])
    top = F.array_max("fused")
    total = F.aggregate("fused", F.lit(0.0), lambda acc, value: acc + F.exp(value - top))
    return (
        scored.join(priors, [scored["host"].eqNullSafe(priors["at_host"]), scored["suffix"].eqNullSafe(priors["at_suffix"])])
        .withColumn("fused", fused)
        .withColumn("posterior", 1 / total)
        .withColumn("language", F.element_at(languages, F.array_position("fused", top).cast("int")))
        .select(
            *slim[:-2],
            F.when(F.col("trigrams") > 0, F.col("language")).alias("language"),
            F.when(F.col("trigrams") > 0, F.col("posterior")).otherwise(0.0).alias("posterior"),
            ((F.col("trigrams") > 0) & (F.col("posterior") >= LEAST_POSTERIOR)).alias("identified"),
        )
    )


def _host_priors(scored: DataFrame, names: list[str]) -> DataFrame:
    """Share of each language at every host, smoothed towards its suffix and the whole corpus."""
    declared = [F.count_if(F.col("declared") == name).cast("double") for name in names]
    hosts = saved(scored.groupBy("host", "suffix").agg(F.array(*declared).alias("seen")), "host-languages")

    def summed(seen: str) -> Column:
        return F.array(*[F.sum(F.col(seen)[k]) for k in range(len(names))])

    def smoothed(seen: str, above: Column) -> Column:
        rows = F.aggregate(seen, F.lit(0.0), lambda acc, value: acc + value)
        return F.zip_with(seen, above, lambda own, prior: (own + PRIOR_ROWS * prior) / (rows + PRIOR_ROWS))

    whole = hosts.agg(summed("seen").alias("seen")).first()["seen"] or [0.0] * len(names)
    overall = F.array(*[F.lit((value + 1) / (sum(whole) + len(names))) for value in whole])
    suffixes = hosts.groupBy(F.col("suffix").alias("of_suffix")).agg(summed("seen").alias("suffix_seen"))
    suffixes = suffixes.select("of_suffix", smoothed("suffix_seen", overall).alias("suffix_prior"))
    return hosts.join(suffixes, hosts["suffix"].eqNullSafe(suffixes["of_suffix"])).select(
        F.col("host").alias("at_host"), F.col("suffix").alias("at_suffix"), smoothed("seen", F.col("suffix_prior")).alias("prior")
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as evidence: their lang column is what they declare, and their source stands for the host."""
    return docs.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, the language of the html element, host and last label of the host's name."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]{2,3})""", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    return pages.select(
        "page_id",
        visible.alias("text"),
        F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is identified, columns unchanged."""
    keyed = document_evidence(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = identify(keyed.select("row_key", "text", "declared", "host", "suffix"), "row_key")
    lost = found.where("not identified").select("row_key").distinct()
    return docs.join(lost, F.xxhash64(docs["doc_id"], docs["text"]) == lost["row_key"], "left_anti")
