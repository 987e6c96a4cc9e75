"""Quality scores without labels: heuristic labellers vote, and a linear model learns from their estimated truth.

Each labeller calls a text good, bad or neither. Expectation-maximisation over
the counts of vote patterns estimates how accurate each labeller is, which
gives every pattern a probability of being good. A hashed linear scorer is
fitted on those probabilities and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm import linear
from tickgate.llm.sampling import bounded_sample
from tickgate.llm.storage import saved
from tickgate.llm.words import STEP, in_chunks, mix, read_words

FIT_DOCUMENTS = 20_000
KEEP_FROM = 0.5
ROUNDS = 200

_ASCII = [chr(code) for code in range(128)]
_UPPER = np.array([c.isupper() for c in _ASCII] + [False] * 128)
_LETTER = np.array([c.isalpha() for c in _ASCII] + [True] * 128)
_MARK = np.array([c.isprintable() and not c.isalnum() and c not in " .,'-" for c in _ASCII] + [False] * 128)
# One bit for each kind of character, so the characters of a word make its shape.
_KINDS = np.zeros(256, np.uint64)
_KINDS[[code for code in range(128) if _UPPER[code]]] = 1
_KINDS[[code for code in range(256) if _LETTER[code] and not _UPPER[code]]] = 2
_KINDS[[code for code in range(128) if _ASCII[code].isdigit()]] = 4
for _place, _code in enumerate(code for code in range(33, 127) if not _ASCII[code].isalnum()):
    _KINDS[_code] = 8 << _place


def _vote(value: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(value), 0, np.where(good, 1, np.where(bad, 2, 0)))


def votes(texts: pa.Array) -> np.ndarray:
    """Votes of the labellers on each text, one column for each: 0 neither, 1 good, 2 bad."""
    texts = texts.fill_null("")
    words = read_words(texts)
    count = np.diff(words.bounds).astype(float)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    letters, size = total(_LETTER), np.diff(offsets).astype(float)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)], float)
    stops = total(np.array([c in ".?!" for c in _ASCII] + [False] * 128))
    with np.errstate(divide="ignore", invalid="ignore"):
        upper, marks, length = total(_UPPER) / letters, total(_MARK) / size, letters / count
        fresh = np.where(count >= 50, distinct / count, np.nan)
        sentence = np.where(count >= 20, stops / count, np.nan)
    return np.stack(
        [
            _vote(upper, upper < 0.1, upper > 0.15),
            _vote(marks, marks < 0.008, marks > 0.015),
            _vote(length, (length > 3) & (length < 9), (length < 2) | (length > 14)),
            _vote(fresh, fresh > 0.4, fresh < 0.2),
            _vote(sentence, (sentence > 0.02) & (sentence < 0.4), (sentence < 0.005) | (sentence > 0.7)),
            _vote(count, count > 20, count < 3),
        ],
        axis=1,
    )


def shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words, the shapes of words, and pairs of neighbouring shapes."""
    texts = texts.fill_null("")
    words = read_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    if not len(owner):
        return owner, owner
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    first, last = np.frombuffer(texts.buffers()[1], dtype=np.int32)[[texts.offset, texts.offset + len(texts)]]
    data = data[first:last]
    shapes = mix(np.bitwise_or.reduceat(_KINDS[data], words.starts) + np.uint64(1))
    within = owner[1:] == owner[:-1]
    pairs = mix(shapes[:-1] * STEP + shapes[1:])[within]
    values = np.concatenate([words.hashes, shapes, pairs])
    return np.concatenate([owner, owner, owner[1:][within]]), (values >> np.uint64(64 - linear.BITS)).astype(np.int64)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is good, and how often each labeller casts each vote on good and on bad texts.

    `patterns` has a row of votes for each pattern, `counts` the texts with it.
    The first guess calls a text bad if any labeller does.
    """
    cast = (patterns[:, :, None] == np.arange(3)).astype(float)
    chance = np.where((patterns == 2).any(axis=1) | (patterns != 1).all(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        mass = np.stack([counts * chance, counts * (1 - chance)])
        rates = np.einsum("cp,plv->clv", mass, cast) + np.array([[0.1, 0.8, 0.1], [0.1, 0.1, 0.8]])[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        good, bad = np.log(mass.sum(axis=1) + 1)[:, None] + np.einsum("plv,clv->cp", cast, np.log(rates))
        chance = 1 / (1 + np.exp(np.clip(bad - good, -35, 35)))
    return chance, rates


def _read_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches):
        cast = votes(batch.column("text"))
        code = cast @ 3 ** np.arange(cast.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(code.astype(np.int64))], ["row_key", "pattern"])


def score_quality(docs: DataFrame, rows: int = FIT_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, label (probability from the labellers alone), score and keep.

    No table of labels is read. Null and empty texts get no vote for being good,
    and the score of a text without features.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("row_key"))
    cast = saved(keyed.select("row_key", "text").mapInArrow(_read_votes, "row_key long, pattern long").distinct(), "labeller-votes")
    counts = cast.groupBy("pattern").count().toPandas().sort_values("pattern", ignore_index=True)  # 729 patterns at most
    codes = counts["pattern"].to_numpy(np.int64)
    chance, _ = estimate(codes[:, None] // 3 ** np.arange(6) % 3, counts["count"].to_numpy(float)) if len(codes) else ([], None)
    spark = docs.sparkSession
    chances = spark.createDataFrame(list(zip(codes.tolist(), map(float, chance), strict=True)), "pattern long, label double")
    labelled = cast.join(F.broadcast(chances), "pattern").select("row_key", "label")
    sample = bounded_sample(labelled, "row_key", rows).join(keyed.select("row_key", "text").where("text is not null"), "row_key")
    model = linear.fit(sample, shape_features)
    scored = linear.score(keyed, shape_features, model)
    return scored.join(labelled, "row_key", "left").select("doc_id", "label", "score", (F.col("score") >= KEEP_FROM).alias("keep"))
