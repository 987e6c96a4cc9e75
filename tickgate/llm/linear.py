"""Logistic regression on hashed features, fitted by FTRL-proximal steps with per-coordinate rates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm.words import in_chunks

BITS = 20
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1

# Hashed features of a column of texts: the text's number and the feature's index, repeats allowed.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights from distinct feature indices of each example and its label, which may be a probability."""
    total, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        rate = (BETA + np.sqrt(squares[at])) / ALPHA + L2
        return np.where(np.abs(total[at]) > L1, (np.sign(total[at]) * L1 - total[at]) / rate, 0.0)

    for _ in range(epochs):
        for features, label in zip(examples, labels, strict=True):
            now = weights(features)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            before = np.sqrt(squares[features])
            squares[features] += slope * slope
            total[features] += slope - (np.sqrt(squares[features]) - before) / ALPHA * now
    return weights(np.arange(1 << BITS))


def fit(sample: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the weights other than 0, from a sample of (text, label).

    The steps depend on one another, so one task takes them all: the sample must be bounded.
    """

    def fit_rows(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sample(frac=1, random_state=0)
        examples = []
        for start in range(0, len(rows), 200):
            texts = pa.array(rows["text"].iloc[start : start + 200], pa.string())
            owners, indices = features(texts)
            pairs = np.unique(owners.astype(np.int64) << BITS | indices)
            cuts = np.searchsorted(pairs, np.arange(len(texts) + 1, dtype=np.int64) << BITS)
            examples += [np.append(pairs[a:b] & ((1 << BITS) - 1), 0).astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        weights = ftrl(examples, rows["label"].to_numpy(float))
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    rows = sample.select("text", F.col("label").cast("double").alias("label"))
    fitted = rows.groupBy().applyInPandas(fit_rows, "feature long, weight double").toPandas()
    return fitted["feature"].to_numpy(np.int64), fitted["weight"].to_numpy(float)


def score(texts: DataFrame, features: Features, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The table with a column `score`, the probability of label 1, in place of text."""
    columns = [name for name in texts.columns if name != "text"]
    kinds = dict(texts.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[model[0]] = model[1]
        for batch in in_chunks(batches):
            owners, indices = features(batch.column("text"))
            heavy = weights[indices] != 0
            pairs = np.unique(owners[heavy].astype(np.int64) << BITS | indices[heavy])
            sums = np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], batch.num_rows) + weights[0]
            chances = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in columns], pa.array(chances)], [*columns, "score"])

    schema = ", ".join(f"`{name}` {kinds[name]}" for name in columns) + ", score double"
    return texts.select(*columns, "text").mapInArrow(run, schema)
