"""Log-probabilities of texts under a weighted backoff automaton of word n-grams.

Every word is a state. A state has an arc for each word that follows it in the
training texts, with a discounted probability, and a failure arc to the root,
whose weight hands what the discounts left over to the words without an arc. A
text is read from left to right: each word takes its arc, or the failure arc and
then the root's arc, and leads to its own state. All words of a batch take
their steps at once, as a word's state depends on no earlier step.

Workers hold the most frequent words and arcs, whose numbers are bounded. For
all others, the texts ask at the place where every occurrence of the same pair
of words arrives, and are answered how often it was seen. So the bounds change
how a score is found, never the score. A pair in a training text was seen there
at least once, so that most pairs, which are seen just once, need no answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.sampling import bounded_sample
from tickgate.llm.storage import saved
from tickgate.llm.words import Words, in_chunks, mix, read_words

# Words and arcs that workers hold at most; the others are looked up.
STATES = 1 << 18
ARCS = 1 << 18
DISCOUNT = 0.75
END = np.uint64(0x5EED0F7E87E4D0FF)
# Distinct values that a task counts, and questions that it gathers, before it hands them on.
HELD = 1_000_000
GATHERED = 400_000
# Documents whose pairs suggest which arcs to hold. It is only about speed.
SUGGESTING = 4000
# Training words for each place that answers, and occurrences of one word after which its pairs go to several places.
PLACE = 1_000_000
SLICE = 100_000
# Codes of words: the number of a held word, or the hash of another one with this bit, which makes it negative.
RARE = np.int64(-(2**63))
# Instead of the code of a word before: the start of a text, and what else an answer can be about.
START, AGAIN, WORD, LAST = (np.int64((1 << 40) + k) for k in range(4))
# What the least frequent arc has of its source's occurrences.
ONCE = math.log10(1 - DISCOUNT)


def held_out(doc_id: Column) -> Column:
    """Documents that are scored but not learned from; null ids are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts with an end after each text, and where each text starts."""
    return np.insert(words.hashes, words.bounds[1:], END).view(np.int64), words.bounds + np.arange(len(words.bounds))


def _counts(values: np.ndarray, seen: np.ndarray, paired: bool) -> pa.RecordBatch:
    columns = [pa.array(values), pa.array(np.full(len(values), paired)), pa.array(seen)]
    return pa.RecordBatch.from_arrays(columns, ["value", "paired", "seen"])


class _Counter:
    """Counts values in bounded memory: what no longer fits is handed on, to be added up later."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append(np.unique(values, return_counts=True))
        if sum(len(part) for part, _ in self.parts) > HELD:
            merged = self._merged()
            if len(merged[0]) > HELD // 2:
                yield self._batch(*merged)
                merged = (merged[0][:0], merged[1][:0])
            self.parts = [merged]

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            yield self._batch(*self._merged())

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        values, where = np.unique(np.concatenate([part for part, _ in self.parts]), return_inverse=True)
        return values, np.bincount(where, np.concatenate([counts for _, counts in self.parts]), len(values)).astype(np.int64)

    @staticmethod
    def _batch(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return _counts(values, counts, False)


def _count(pairs: np.ndarray):
    """Counts all words, and the pairs with one of the given sorted keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, together = _Counter(), np.zeros(len(pairs), np.int64)
        for batch in in_chunks(batches):
            values, bounds = _with_ends(read_words(batch.column("text")))
            yield from counter.add(values)
            where = _numbers(pairs, _pair_keys(*_neighbours(values, bounds)))
            together += np.bincount(where[where >= 0], minlength=len(pairs))
        yield from counter.rest()
        yield _counts(pairs[together > 0], together[together > 0], True)

    return run


def _numbers(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted table, or -1."""
    where = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[where] == values, where, -1) if len(known) else np.full(len(values), -1)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One value for each word and the word before it; as words are hashes, two pairs hardly ever share it."""
    return before ^ (words << 1)


def _neighbours(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words but the first of each text, after the words before them."""
    follows = np.ones(len(values), bool)
    follows[bounds[:-1]] = False
    targets = np.flatnonzero(follows)
    return values[targets - 1], values[targets]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches):
        sources, targets = _neighbours(*_with_ends(read_words(batch.column("text"))))
        _, first, seen = np.unique(_pair_keys(sources, targets), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sources[first]), pa.array(targets[first]), pa.array(seen)], ["source", "target", "seen"]
        )


def _most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """At most `size` rows with the highest counts: all that were seen as often as some power of two."""
    power = F.floor(F.log2("seen")).cast("int")
    by_power = {row[0]: row[1] for row in counts.groupBy(power).count().collect()}
    lowest, held = max(by_power, default=0) + 1, 0
    while lowest > 0 and held + by_power.get(lowest - 1, 0) <= size:
        lowest -= 1
        held += by_power.get(lowest, 0)
    return counts.where(F.col("seen") >= 1 << lowest)


class Automaton:
    """States with their root probability and failure weight, and the arcs between them, as sorted tables.

    `failure` gives the failure weights where `pairs` are not all arcs of these states.
    """

    def __init__(
        self,
        words: np.ndarray,
        seen: np.ndarray,
        pairs: np.ndarray,
        together: np.ndarray,
        tokens: int,
        distinct: int,
        failure: np.ndarray | None = None,
    ):
        self.words = words
        self.seen = seen
        self.root = np.log10((seen + 0.5) / (tokens + 0.5 * (distinct + 1)))
        self.arcs = pairs
        source, target = pairs >> 32, pairs & 0xFFFFFFFF
        chances = (together - DISCOUNT) / seen[source] if len(pairs) else np.zeros(0)
        self.weights = np.log10(chances)
        if failure is None:
            taken = np.bincount(source, chances, len(words))
            covered = np.bincount(source, 10 ** self.root[target], len(words))
            failure = np.log10(np.maximum(1 - taken, 1e-12) / np.maximum(1 - covered, 1e-12))
        self.failure = failure

    def read(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State of each word and the arc to it (-1: none held), its root probability and its probability.

        Words without a state lack the root's share, and the words after them the failure weight.
        """
        states = _numbers(self.words, values)
        known = states >= 0
        root = np.where(known, self.root[states], 0.0) if len(self.words) else np.zeros(len(values))
        before = np.append(-1, states[:-1])
        before[bounds[:-1]] = -1
        arcs = _numbers(self.arcs, np.where(known & (before >= 0), before << 32 | states, -1))
        failure = np.where(before >= 0, self.failure[before], 0.0) if len(self.words) else 0.0
        weights = self.weights[arcs] if len(self.arcs) else 0.0
        return np.stack([states, arcs]), root, np.where(arcs >= 0, weights, failure + root)


def _packed(*columns: np.ndarray) -> bytes:
    """Three columns of longs as one compressed value after their length. Bytes of the same rank lie together, mostly zeros."""
    size = len(columns[0])
    planes = np.stack(columns).astype(np.int64).view(np.uint8).reshape(3, size, 8).transpose(0, 2, 1)
    return size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(value: bytes) -> np.ndarray:
    size = int.from_bytes(value[:8], "little")
    planes = np.frombuffer(pa.decompress(value[8:], 24 * size, "zstd"), np.uint8).reshape(3, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _ask(automaton: Automaton, places: int):
    """Reads texts as far as the held arcs go, and asks for the other words and pairs.

    A question has the text, whether it is learned from, the word before and the
    word. Questions about a rare word meet at one place, so it is counted there;
    those about a pair of words meet too. Until it is answered, a pair counts as
    seen once.
    """
    # State -1, of words without one, takes the last entry.
    seen = np.append(automaton.seen, 1).astype(np.int64)

    def questions(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
        values, bounds = _with_ends(read_words(batch.column("text")))
        (states, arcs), root, chance = automaton.read(values, bounds)
        codes = np.where(states >= 0, states, values | RARE)
        sources, before = np.append(START, codes[:-1]), np.append(-1, states[:-1])
        sources[bounds[:-1]] = START
        is_open = (arcs < 0) & (sources != START)
        chance = np.where(is_open, ONCE - np.log10(seen[before]), chance)
        sizes = np.diff(bounds)
        docs = pa.StructArray.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(np.add.reduceat(part, bounds[:-1])) for part in (root, chance))],
            ["doc_id", "n_tokens", "root", "chance"],
        )
        asked = np.flatnonzero(is_open | (states < 0))
        learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        rows = np.repeat(2 * np.arange(len(batch)) + learned, sizes)[asked]
        source, target = sources[asked], codes[asked]
        part = mix(target) % (1 + seen[before[asked]] // SLICE).astype(np.uint64)
        place = np.where(target < 0, mix(target), mix(mix(source) + part)) % np.uint64(places)
        return docs, np.stack([rows, source, target, place.astype(np.int64)])

    def sent(chunk: int, docs: list[pa.StructArray], asked: list[np.ndarray]) -> pa.RecordBatch:
        for questions_of, start in zip(asked, np.cumsum([0, *map(len, docs)]), strict=False):
            questions_of[0] += 2 * start
        rows, source, target, place = np.concatenate(asked, axis=1)
        # Questions with the same word before lie together, which compresses well.
        order = np.argsort(place << 32 | source & 0xFFFFFFFF)
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1)) if len(order) else np.zeros(2, np.int64)
        parts = [order[start:end] for start, end in zip(cuts[:-1], cuts[1:], strict=True)]
        # The texts' own figures go along with one of the parts.
        carrier = int(mix(np.array([chunk]))[0] % np.uint64(len(parts)))
        ends = (np.arange(len(parts) + 1) > carrier) * sum(map(len, docs))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([int(place[part[0]]) if len(part) else chunk % places for part in parts], pa.int64()),
                pa.array([chunk] * len(parts), pa.int64()),
                pa.array([_packed(rows[part], source[part], target[part]) for part in parts], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(docs)),
            ],
            ["place", "chunk", "entries", "docs"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, docs, asked = 0, [], []
        for batch in in_chunks(batches):
            if not docs:
                chunk = batch.column("row")[0].as_py()
            for part, held in zip(questions(batch), (docs, asked), strict=True):
                held.append(part)
            if sum(part.shape[1] for part in asked) > GATHERED:
                yield sent(chunk, docs, asked)
                docs, asked = [], []
        if docs:
            yield sent(chunk, docs, asked)

    return run


def _answer(seen: np.ndarray):
    """Answers all questions of a place, and tells which words follow the words before.

    An answer has the text, what it is about and a count: of a pair seen again,
    of a rare word, or, with the code of the word before, of a word that was never
    seen after it.
    """

    def run(table: pa.Table) -> pa.Table:
        entries = [_unpacked(value) for value in table.column("entries").to_pylist()]
        rows, source, target = np.concatenate(entries, axis=1)
        learned, rare = rows & 1, target < 0
        times = np.append(seen, 0)[np.where(rare, -1, target)]
        words, where = np.unique(target[rare], return_inverse=True)
        times[rare] = np.bincount(where, learned[rare], len(words)).astype(np.int64)[where]
        _, first, pair = np.unique(mix(source) ^ target.view(np.uint64), return_index=True, return_inverse=True)
        together = np.bincount(pair, learned, len(first)).astype(np.int64)

        known = first[(together > 0) & (source[first] != START)]
        followed, where = np.unique(source[known], return_inverse=True)
        kinds, covered = np.bincount(where, minlength=len(followed)), np.bincount(where, 2 * times[known] + 1, len(followed))
        follows = pa.StructArray.from_arrays(
            [pa.array(followed), pa.array(kinds), pa.array(covered.astype(np.int64))], ["source", "kinds", "covered"]
        )

        together = together[pair]
        new = (together == 0) | (source == START)
        end = END.view(np.int64) | RARE
        answers, start = [], 0
        for part in entries:
            here = slice(start, start := start + part.shape[1])
            again, word, unseen = (np.flatnonzero(kind[here]) + here.start for kind in (~new & (together > 1), rare, new))
            about = [np.full(len(again), AGAIN), np.where(target[word] == end, LAST, WORD), source[unseen]]
            counts = [together[again], times[word], times[unseen]]
            answers.append(_packed(rows[np.concatenate([again, word, unseen])] >> 1, np.concatenate(about), np.concatenate(counts)))
        ends = np.append(0, np.full(len(entries), len(follows)))
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "entries": pa.array(answers, pa.binary()),
                "docs": table.column("docs"),
                "follows": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), follows),
            }
        )

    return run


def _add_up(left_over: np.ndarray, total: float):
    """Adds the answers to what the texts had without them; rare words that no held weight leads on from stay in a list."""

    def run(table: pa.Table) -> pa.Table:
        docs = pa.concat_arrays([part.flatten() for part in table.column("docs").chunks])
        doc_id, n_tokens, root, chance = docs.flatten()
        rows, about, seen = np.concatenate([_unpacked(value) for value in table.column("entries").to_pylist()], axis=1)
        again, word = about == AGAIN, (about == WORD) | (about == LAST)
        new = ~again & ~word
        share = np.log10((seen + 0.5) / total)
        gain = np.where(again, np.log10(np.maximum(seen - DISCOUNT, DISCOUNT)) - ONCE, 0.0)
        gain -= np.where(about == WORD, np.log10(np.maximum(seen, 1)), 0.0)
        gain += np.where(new, share, 0.0) - np.where(new & (about != START), ONCE, 0.0)
        gain += np.append(left_over, 0.0)[np.where((about >= 0) & (about < START), about, -1)]

        def added(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values, len(docs))

        rare = np.flatnonzero(about < 0)
        rare = rare[np.argsort(rows[rare], kind="stable")]
        cuts = np.searchsorted(rows[rare], np.arange(len(docs) + 1))
        return pa.table(
            {
                "doc_id": doc_id,
                "row": pa.array(np.arange(len(docs)) + table.column("chunk")[0].as_py()),
                "n_tokens": n_tokens,
                "unknown": pa.array(added(word & (seen == 0)).astype(np.int64)),
                "root": pa.array(root.to_numpy() + added(np.where(word, share, 0.0))),
                "chance": pa.array(chance.to_numpy() + added(gain)),
                "sources": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(about[rare])),
            }
        )

    return run


def _automaton(words: DataFrame, suggested: pd.DataFrame, pairs: DataFrame, tokens: int, distinct: int) -> Automaton:
    """The automaton of the given words and of the suggested pairs among them, without failure weights."""
    held = words.toPandas().sort_values("value")
    known, seen = held["value"].to_numpy(np.int64), held["seen"].to_numpy(np.int64)
    top = suggested.merge(pairs.toPandas(), left_on="key", right_on="value")
    source, target = (_numbers(known, top[side].to_numpy(np.int64)) for side in ("source", "target"))
    inside = (source >= 0) & (target >= 0)
    codes, together = (source << 32 | target)[inside], top["seen"].to_numpy(np.int64)[inside]
    order = np.argsort(codes)
    return Automaton(known, seen, codes[order], together[order], tokens, distinct, np.zeros(len(known)))


def _left_over(automaton: Automaton, follows: DataFrame, total: float) -> np.ndarray:
    """For each state the log10 of what its discounts leave for a word without an arc, as a multiple of the root's share."""
    found = follows.where("source >= 0").toPandas()
    size, source = len(automaton.words), found["source"].to_numpy(np.int64)
    start, end = automaton.arcs >> 32, automaton.arcs & 0xFFFFFFFF
    kinds = np.bincount(source, found["kinds"], size) + np.bincount(start, minlength=size)
    covered = np.bincount(source, found["covered"], size) + np.bincount(start, 2 * automaton.seen[end] + 1, size)
    return np.where(kinds > 0, np.log10(DISCOUNT * np.maximum(kinds, 1) / np.maximum(1 - covered / (2 * total), 1e-12)), 0.0)


def score_texts(docs: DataFrame, states: int = STATES, arcs: int = ARCS) -> DataFrame:
    """One row per document with its log10 probability.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (each token by its smoothed count
    alone) and score (by the automaton). Null texts count as empty: they have
    the end only. Workers hold at most `states` words and `arcs` arcs; the scores
    do not depend on either.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    few = bounded_sample(training, "doc_id", SUGGESTING).select("text").mapInArrow(_count_pairs, "source long, target long, seen long")
    few = saved(few.groupBy("source", "target").agg(F.sum("seen").alias("seen")), "suggested-pairs")
    suggested = _most_frequent(few, arcs).select("source", "target").toPandas().astype(np.int64)
    suggested["key"] = _pair_keys(suggested["source"].to_numpy(), suggested["target"].to_numpy())

    counted = training.select("text").mapInArrow(_count(np.unique(suggested["key"].to_numpy())), "value long, paired boolean, seen long")
    counts = saved(counted.groupBy("value", "paired").agg(F.sum("seen").alias("seen")), "word-counts")
    words, pairs = (counts.where(kind).select("value", "seen") for kind in ("not paired", "paired"))
    totals = words.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = totals["tokens"], totals["distinct"]
    total = tokens + 0.5 * (distinct + 1)
    automaton = _automaton(_most_frequent(words, states), suggested, pairs, tokens, distinct)

    of_texts = "chunk long, entries binary, docs array<struct<doc_id: long, n_tokens: long, root: double, chance: double>>"
    answers = saved(
        texts.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(_ask(automaton, 1 + tokens // PLACE), f"place long, {of_texts}")
        .groupBy("place")
        .applyInArrow(_answer(automaton.seen), f"{of_texts}, follows array<struct<source: long, kinds: long, covered: long>>"),
        "answers",
    )
    follows = answers.select(F.inline("follows")).groupBy("source").agg(F.sum("kinds").alias("kinds"), F.sum("covered").alias("covered"))
    read = saved(
        answers.drop("follows")
        .groupBy("chunk")
        .applyInArrow(
            _add_up(_left_over(automaton, follows, total), total),
            "doc_id long, row long, n_tokens long, unknown long, root double, chance double, sources array<long>",
        ),
        "read-texts",
    )
    left_over = F.log10(DISCOUNT * F.col("kinds") / F.greatest(1 - F.col("covered") / (2 * total), F.lit(1e-12)))
    failures = (
        read.select("row", F.explode("sources").alias("source"))
        .join(follows.where("source < 0"), "source")
        .groupBy("row")
        .agg(F.sum(left_over).alias("failures"))
    )
    return read.join(failures, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_tokens") - F.col("unknown")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("root").alias("base_score"),
        (F.col("chance") + F.coalesce("failures", F.lit(0.0))).alias("score"),
    )
