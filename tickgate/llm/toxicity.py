"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm import linear
from tickgate.llm.sampling import bounded_sample
from tickgate.llm.words import PLAIN_CODES, STEP, mix, read_words

# Labelled documents the model is fitted on at most.
FIT_DOCUMENTS = 20_000
# Documents that score at least this much are called toxic.
THRESHOLD = 0.3


def gram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Single words, neighbouring pairs, and pairs with one word between them."""
    words = read_words(texts, PLAIN_CODES)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    owners, values = [owner], [words.hashes]
    for gap in (1, 2):
        within = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][within])
        values.append(mix(words.hashes[:-gap] * STEP + words.hashes[gap:] + np.uint64(gap))[within])
    indices = (np.concatenate(values) >> np.uint64(64 - linear.BITS)).astype(np.int64)
    return np.concatenate(owners), indices


def held_out(doc_id: Column) -> Column:
    """Documents kept from learning, to measure the scores on; null ids count as learning rows without a label."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    Scores depend on the text alone; null and empty texts get the score of a
    text without known words. Labels of held-out documents are never read. If no
    document is labelled every score is 0.5.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sample = bounded_sample(known, "doc_id", rows).join(docs.select("doc_id", "text"), "doc_id")
    model = linear.fit(sample, gram_features)
    scored = linear.score(docs.select("doc_id", "text"), gram_features, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
