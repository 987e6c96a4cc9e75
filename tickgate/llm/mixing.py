"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells' token
probabilities are raked until each marginal has its target share of the sample's
tokens. No probability exceeds 1: a category too small for its target is kept
whole, and the others of its marginal share what it lacks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.storage import broadcast_up_to, saved

MARGINS = ("source", "lang", "topic")
# Target share of a category: its own share of the tokens to this power, so small categories gain.
POWERS = {"source": 0.85, "lang": 0.85, "topic": 0.9}
# Share of all tokens that the sample has unless its size is given.
KEPT = 0.8
UNKNOWN = "(unknown)"


def topic_of(text: Column, tokens: Column) -> Column:
    """A coarse topic from the text's form."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike("[Ll]icen[sc]e|[Cc]opyright|[Rr]ights reserved"), "notice")
        .when(tokens < 100, "note")
        .when(tokens < 1000, "article")
        .otherwise("long read")
    )


def _reachable(target: np.ndarray, available: np.ndarray, total: float) -> np.ndarray:
    """Tokens wanted of each category: its share of the total, or all it has if that is less; the others share the rest."""
    wanted, whole = np.zeros(len(target)), np.zeros(len(target), bool)
    while True:
        left = np.where(whole, 0.0, target)
        rest = max(total - available[whole].sum(), 0.0)
        wanted = np.where(whole, available, left / max(left.sum(), 1e-300) * rest)
        short = ~whole & (wanted > available)
        if not short.any():
            return wanted
        whole |= short


def rake(
    tokens: np.ndarray, categories: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500, total: float | None = None
) -> np.ndarray:
    """Weight of each cell at which every marginal's token shares equal their targets.

    `categories` holds, for each marginal, the category number of each cell. With a
    `total`, the weights are probabilities of a sample of so many tokens: none exceeds 1.
    Targets that the tokens of a category cannot meet are shared out among the others.
    """
    most = np.inf if total is None else 1.0
    size = tokens.sum() if total is None else total
    wanted = []
    for of, target in zip(categories, targets, strict=True):
        held = np.bincount(of, tokens, len(target))
        available = held if total is not None else np.where(held > 0, np.inf, 0.0)
        wanted.append(_reachable(target, available, size))
    weights = np.ones(len(tokens))
    for _ in range(rounds):
        before = weights
        for of, want in zip(categories, wanted, strict=True):
            held = np.bincount(of, weights * tokens, len(want))
            weights = np.minimum(weights * np.divide(want, held, out=np.ones(len(want)), where=held > 0)[of], most)
        if np.abs(weights - before).max(initial=0) < 1e-9:
            break
    return weights


def _flattened(cells: pd.DataFrame, margin: str) -> tuple[np.ndarray, np.ndarray]:
    of, names = pd.factorize(cells[margin])
    shares = np.bincount(of, cells["tokens"], len(names))
    shares = shares / max(shares.sum(), 1)
    return of, shares ** POWERS[margin]


def mixture(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 0, total: float | None = None
) -> DataFrame:
    """One row per document with the probability of being sampled and the decision.

    Returns row_key (a hash of the document), doc_id, source, lang, topic,
    tokens, probability and sampled. `targets` gives shares by marginal and
    category; a marginal left out has its own shares, flattened. `total` is the
    number of tokens the sample should have. Without it, the sample has KEPT of
    all tokens, or more if no probability would reach 1. Null sources and
    languages form a category of their own; documents without tokens have
    probability 0. Rows repeated whole share one decision.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = saved(
        docs.select(
            F.xxhash64("doc_id", "text").alias("row_key"),
            "doc_id",
            F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
            F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
            text.alias("text"),
            F.regexp_count(text, F.lit(r"\S+")).alias("tokens"),
        ).select("row_key", "doc_id", "source", "lang", topic_of(F.col("text"), F.col("tokens")).alias("topic"), "tokens"),
        "counted-documents",
    )
    table = counted.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").toPandas()
    table = table.sort_values(list(MARGINS), ignore_index=True)
    parts = [_flattened(table, margin) for margin in MARGINS]
    for place, margin in enumerate(MARGINS):
        if targets and margin in targets:
            wanted = np.array([targets[margin].get(name, 0.0) for name in pd.unique(table[margin])])
            parts[place] = (parts[place][0], wanted)
    held = table["tokens"].to_numpy(float)
    size = KEPT * held.sum() if total is None else total
    chances = rake(held, [of for of, _ in parts], [target for _, target in parts], total=size)
    if total is None and chances.max(initial=0) > 0:
        chances = chances / chances.max()
    table["probability"] = chances
    spark = docs.sparkSession
    known = spark.createDataFrame(table.drop(columns="tokens"), ", ".join(f"{name} string" for name in MARGINS) + ", probability double")
    chance = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return (
        counted.join(broadcast_up_to(known, 1_000_000), list(MARGINS), "left")
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0))
        .select("row_key", "doc_id", *MARGINS, "tokens", "probability", (chance < F.col("probability")).alias("sampled"))
    )


def sample_mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 0) -> DataFrame:
    """The sampled documents, columns unchanged."""
    chosen = mixture(docs, targets, seed).where("sampled").select("row_key").distinct()
    return docs.join(chosen, F.xxhash64(docs["doc_id"], docs["text"]) == chosen["row_key"], "left_semi")
