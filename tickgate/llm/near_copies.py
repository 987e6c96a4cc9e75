"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Two sets that similar share a shingle within their prefixes, the first shingles
of each set in an order that puts rare ones first. Documents meet on those
shingles, and pairs that their sizes or the places of the shared shingle rule
out are dropped. Each pair left is verified once, on the texts.

Documents with equal sets are one class from the start. The classes that share
a shingle are first compared with a few hubs only, and those still apart with
hubs of other groups; what that links needs no further comparison, so a large
group of near copies takes steps in proportion to its size. Afterwards every pair of classes that share a prefix shingle and
are still apart is verified, so no link between different texts is lost.

Where many classes at a shingle are still apart, as in a group whose copies were
changed a little too much, they meet on their differences from a central set
instead. Two sets that link, but not both with the central one, differ from it
in the same places, while most of the others differ from it each in its own way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.components import connected_components
from tickgate.llm.frequent import FrequentValues, where_shared
from tickgate.llm.storage import broadcast_up_to, saved
from tickgate.llm.words import in_chunks, mix, read_words, shingle_sets

WIDTH = 5
PERCENT = 75
# Shingles whose frequency orders the prefixes; all others count as rare. The order affects speed, never results.
RANKED = 1 << 16
# Hubs that each set is compared with in a round, and rounds at most before all pairs that are still apart.
HUBS = 3
ROUNDS = 2
# Sets outside the largest group at a shingle with which all sets there are compared directly.
OUTSIDE = 100
# Columns of 64 bits each that mark in which of 256 equal parts of the hash range a set differs from its hub.
MARKS = ("marks_0", "marks_1", "marks_2", "marks_3")


def set_digest(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of a sorted set."""
    places = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + places))], np.uint64)).view(np.int64)[0])


def _describe(width: int, ranked: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = FrequentValues(ranked)
        seen: set[int] = set()
        for batch in in_chunks(batches):
            sets = list(shingle_sets(read_words(batch.column("text")), width))
            digests = [set_digest(shingles) if len(shingles) else None for shingles in sets]
            fresh = [k for k, digest in enumerate(digests) if digest is not None and digest not in seen]
            seen.update(digests[k] for k in fresh)
            if fresh:
                summary.add(np.concatenate([sets[k] for k in fresh]).view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "digest": pa.array(digests, pa.int64()),
                    "size": pa.array([len(shingles) for shingles in sets], pa.int64()),
                    "regions": pa.array([_regions(shingles) for shingles in sets], pa.list_(pa.int32())),
                    "shared": pa.nulls(len(sets), pa.int64()),
                }
            )
        keep = summary.counts > 1
        nothing = pa.nulls(int(keep.sum()), pa.int64())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": nothing,
                "digest": nothing,
                "size": pa.array(summary.counts[keep]),
                "regions": pa.nulls(len(nothing), pa.list_(pa.int32())),
                "shared": pa.array(summary.values[keep]),
            }
        )

    return run


def _regions(shingles: np.ndarray) -> np.ndarray:
    """Shingles of the set in each of 256 equal parts of the hash range."""
    return np.bincount(shingles >> np.uint64(56), minlength=256).astype(np.int32)


def _prefixes(width: int, percent: int, ranks: tuple[np.ndarray, np.ndarray]):
    """Rows (shingle, digest, size, place, ranked) of the prefix of each distinct set."""
    ranked, counts = ranks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_chunks(batches):
            parts, owners, sizes, heads = [], [], [], []
            for shingles in shingle_sets(read_words(batch.column("text")), width):
                digest = set_digest(shingles) if len(shingles) else None
                if digest is None or digest in seen:
                    continue
                seen.add(digest)
                values = shingles.view(np.int64)
                where = np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)
                rank = np.where(ranked[where] == values, counts[where], 0)
                size = len(values)
                head = size - (percent * size + 99) // 100 + 1
                order = np.argsort(rank, kind="stable")[:head]
                parts.append(np.stack([values[order], np.arange(head), rank[order] > 0]))
                owners.append(digest)
                sizes.append(size)
                heads.append(head)
            if parts:
                values, places, known = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values),
                        pa.array(np.repeat(np.array(owners, np.int64), heads)),
                        pa.array(np.repeat(np.array(sizes, np.int32), heads)),
                        pa.array(places.astype(np.int32)),
                        pa.array(known.astype(bool)),
                    ],
                    ["shingle", "digest", "size", "place", "ranked"],
                )

    return run


def _texts(width: int):
    """Rows (digest, text) with each distinct set of a partition once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_chunks(batches):
            chosen, digests = [], []
            for place, shingles in enumerate(shingle_sets(read_words(batch.column("text")), width)):
                digest = set_digest(shingles) if len(shingles) else None
                if digest is not None and digest not in seen:
                    seen.add(digest)
                    chosen.append(place)
                    digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.int64()), batch.column("text").take(pa.array(chosen, pa.int64()))], ["digest", "text"]
            )

    return run


def _verify(width: int, percent: int):
    """Keep the pairs (a, b, text_a, text_b) that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_chunks(iter([whole]), "text_a"):
                left = shingle_sets(read_words(batch.column("text_a")), width)
                right = shingle_sets(read_words(batch.column("text_b")), width)
                similar = []
                for a, b in zip(left, right, strict=True):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    similar.append(100 * common >= percent * (len(a) + len(b) - common))
                yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return run


def _differences(width: int, percent: int):
    """Rows for sets (a) and a hub (b): the first shingles that only one of the two has, those that the hub lacks before the others.

    All sets of a hub share this order. Two sets that link, but not both with the
    hub, have so many differences from it in common that they meet on the first
    ones. `linked` sets meet only unlinked ones, and need as few as those marked
    `near`; each also has a row without a shingle.
    """
    more, less = 100 + percent, 100 - percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_chunks(iter([whole]), "text_a"):
                left = shingle_sets(read_words(batch.column("text_a")), width)
                right = shingle_sets(read_words(batch.column("text_b")), width)
                rows, values, places, near, apart, sizes, linked, marks = [], [], [], [], [], [], [], []
                for row, (own, hub) in enumerate(zip(left, right, strict=True)):
                    only = np.concatenate([np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)])
                    links = more * len(only) <= less * (len(own) + len(hub))
                    # Least differences in common with a set that doesn't link with the hub, and with any set.
                    common = max(1, -((-more * len(only) - less * (len(hub) - len(own))) // (2 * more)))
                    least = common if links else min(common, max(1, -((less * (len(own) + len(hub)) - more * len(only)) // 200)))
                    head = np.arange(-1 if links else 0, max(0, len(only) - least + 1))
                    rows.append(np.full(len(head), row))
                    values.append(only.view(np.int64)[head])
                    places.append(head)
                    near.append((head >= 0) & (head <= len(only) - common))
                    apart.append(np.full(len(head), len(only)))
                    sizes.append(np.full(len(head), len(own)))
                    linked.append(np.full(len(head), links))
                    marks.append(np.tile(np.packbits(_regions(only) > 0).view(np.int64), (len(head), 1)))
                if rows:
                    place = np.concatenate(places)
                    columns = {
                        "shingle": pa.array(np.concatenate(values), mask=place < 0),
                        "size": pa.array(np.concatenate(sizes)),
                        "place": pa.array(place),
                        "apart": pa.array(np.concatenate(apart)),
                        "near": pa.array(np.concatenate(near)),
                        "linked": pa.array(np.concatenate(linked)),
                        **dict(zip(MARKS, map(pa.array, np.concatenate(marks).T.copy()), strict=True)),
                    }
                    known = batch.select(["a", "b", "component"]).take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([*known.columns, *columns.values()], [*known.schema.names, *columns])

    return run


def _may_link(percent: int) -> Column:
    """Length and positional filters for two sets that share a shingle.

    At their first common shingle, what is left of the shorter rest bounds the
    overlap. A pair that meets again at later shingles is kept by that first one.
    """
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (
        (percent * F.greatest("size_a", "size_b") <= 100 * F.least("size_a", "size_b"))
        & ((100 + percent) * rest >= percent * (F.col("size_a") + F.col("size_b")))
        & (F.col("a") != F.col("b"))
    )


def _side(table: DataFrame, side: str, *more: Column) -> DataFrame:
    names = {"digest": side, "size": f"size_{side}", "place": f"place_{side}"}
    return table.select("shingle", *[F.col(name).alias(alias) for name, alias in names.items()], *more)


class _Verifier:
    """Verifies pairs of sets by their texts."""

    def __init__(self, docs: DataFrame, classes: DataFrame, width: int, percent: int):
        self.docs, self.classes, self.width, self.percent = docs.select("doc_id", "text"), classes, width, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs of (a, b) that are similar enough, after the suffix filter."""
        pairs = self._with_texts(saved(self._suffix_filter(pairs), "near-copy-pairs"))
        verified = pairs.select("a", "b", "text_a", "text_b").mapInArrow(_verify(self.width, self.percent), "a long, b long")
        return saved(verified, "near-copy-links")

    def differences(self, pairs: DataFrame) -> DataFrame:
        """How sets (a, component) differ from their hubs (b); see :func:`_differences`."""
        schema = "a long, b long, component long, shingle long, size long, place long, apart long, near boolean, linked boolean"
        schema += "".join(f", {name} long" for name in MARKS)
        return saved(self._with_texts(pairs).mapInArrow(_differences(self.width, self.percent), schema), "hub-differences")

    def _with_texts(self, pairs: DataFrame) -> DataFrame:
        """The saved pairs with a text of each of their sets."""
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "near-copy-digests")
        few = broadcast_up_to(wanted, 1_000_000)
        # Each class is read from its first document; only where no row of a class has a doc_id is that NULL.
        first = saved(self.classes.join(few, "digest", "left_semi").select("first_id").distinct(), "near-copy-documents")
        chosen = self.docs.join(broadcast_up_to(first, 1_000_000), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        texts = chosen.select("text").mapInArrow(_texts(self.width), "digest long, text string")
        texts = texts.join(few, "digest", "left_semi")
        texts = saved(texts.groupBy("digest").agg(F.first("text").alias("text")), "near-copy-texts")
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("digest").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs

    def _suffix_filter(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs whose shingles spread too differently over the hash range to be similar enough.

        The differences in each region add up to at most the shingles that only one of the sets has.
        """
        regions = self.classes.select("digest", "size", "regions")
        apart = F.aggregate(
            F.zip_with("regions_a", "regions_b", lambda a, b: F.abs(a - b)), F.lit(0), lambda total, step: total + step
        )
        for side in "ab":
            known = regions.select(
                F.col("digest").alias(side), F.col("size").alias(f"size_{side}"), F.col("regions").alias(f"regions_{side}")
            )
            pairs = pairs.join(known, side)
        return pairs.where(
            (100 + self.percent) * apart <= (100 - self.percent) * (F.col("size_a") + F.col("size_b"))
        ).select("a", "b")


def near_copies(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, ranked: int = RANKED, outside: int = OUTSIDE
) -> DataFrame:
    """One row per document with its group of near copies.

    Returns doc_id, n_shingles (distinct shingles of `width` words; a text of
    fewer words is one shingle) and component_id, the smallest doc_id that links
    reach from the document, itself included. Two documents link when their
    sets' intersection is at least `percent` hundredths of their union. Null and
    empty texts have no shingles and link with nothing. `ranked` and `outside`
    change how links are found, never which.
    """
    described = saved(
        docs.select("doc_id", "text").mapInArrow(
            _describe(width, ranked), "doc_id long, digest long, size long, regions array<int>, shared long"
        ),
        "shingle-sets",
    )
    rows = described.where("shared is null")
    classes = saved(
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("size").alias("size"), F.max("regions").alias("regions")),
        "shingle-classes",
    )
    top = (
        described.where("shared is not null")
        .groupBy("shared")
        .agg(F.sum("size").alias("count"))
        .orderBy(F.desc("count"), "shared")
        .limit(ranked)
        .toPandas()
        .sort_values("shared")
    )
    ranks = (np.append(top["shared"].to_numpy(np.int64), np.int64(2**63 - 1)), np.append(top["count"].to_numpy(np.int64), 0))
    shared = _shared_prefixes(docs, width, percent, ranks)

    verifier = _Verifier(docs, classes, width, percent)
    members = shared.withColumn("component", F.col("digest"))
    tested = links = groups = None
    for turn in range(ROUNDS):
        turns = range(turn * HUBS, (turn + 1) * HUBS)
        hubs = saved(reduce(DataFrame.unionAll, [_hub_pairs(members, percent, number) for number in turns]).distinct(), "hub-pairs")
        found = verifier.links(hubs if tested is None else hubs.join(tested, ["a", "b"], "left_anti"))
        tested = hubs if tested is None else tested.unionAll(hubs)
        if turn and found.isEmpty():
            break
        links = found if links is None else links.unionAll(found)
        groups = connected_components(links)
        members = _grouped(shared, groups)
    unsettled = _unsettled(members)
    there = saved(members.join(unsettled.where(F.col("outside") > outside), "shingle"), "crowded-shingles")
    central = _central_sets(there)
    of_central = broadcast_up_to(central, 1_000_000).select("main", F.lit(True).alias("has_central"))
    few = (F.col("outside") <= outside) | F.col("has_central").isNull()
    apart = _pairs_apart(members, unsettled.join(of_central, "main", "left").where(few), percent)
    if not central.isEmpty():
        differences = verifier.differences(_central_pairs(there, central))
        links = links.unionAll(differences.where("linked and shingle is null").select("a", "b"))
        apart = apart.unionAll(_pairs_alike(differences, percent, MARKS)).distinct()
    groups = connected_components(links.unionAll(verifier.links(apart.join(tested, ["a", "b"], "left_anti"))))

    labelled = classes.join(groups, classes["digest"] == groups["node"], "left").select(
        "digest", "first_id", F.coalesce("component", "digest").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(smallest, "component").select("digest", "component_id")
    return rows.join(labels, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_prefixes(docs: DataFrame, width: int, percent: int, ranks: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Prefix shingles that at least two sets have.

    Shingles ranked as frequent are known to be shared, so their rows are
    spread over all partitions instead of being brought together.
    """
    prefixes = docs.select("text").mapInArrow(
        _prefixes(width, percent, ranks), "shingle long, digest long, size int, place int, ranked boolean"
    )
    shared = where_shared(prefixes, "shingle", "digest").select("shingle", "digest", "size", "place")
    return saved(shared.distinct(), "shared-shingles")


def _grouped(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The shared prefix shingles with the group that their set is in so far."""
    own = groups.select(F.col("node").alias("digest"), "component")
    members = shared.join(own, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    return saved(members, "grouped-shingles")


def _hub_pairs(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each set with one of another group: of the hubs at its prefix shingles, the one it meets most often.

    The hubs of a shingle are the first and last of its sets in an order that differs in each turn.
    """
    member = F.struct(F.xxhash64("digest", F.lit(turn)).alias("order"), "digest", "size", "place", "component")
    hubs = (
        members.groupBy("shingle")
        .agg(F.min(member).alias("first"), F.max(member).alias("last"))
        .select("shingle", F.explode(F.array("first", "last")).alias("hub"))
        .select("shingle", "hub.*")
    )
    return (
        _side(members, "a", F.col("component").alias("group_a"))
        .join(_side(hubs, "b", F.col("component").alias("group_b")), "shingle")
        .where("group_a <> group_b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("meetings"), F.max(_may_link(percent)).alias("possible"))
        .where("possible")
        .groupBy("a")
        .agg(F.max(F.struct("meetings", "b")).alias("hub"))
        .select(F.least("a", "hub.b").alias("a"), F.greatest("a", "hub.b").alias("b"))
    )


def _unsettled(members: DataFrame) -> DataFrame:
    """Shingles whose sets are in several groups so far: the largest group, and how many sets are outside it."""
    return saved(
        members.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("shingle")
        .agg(F.max(F.struct("members", "component")).alias("most"), F.sum("members").alias("members"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("shingle", F.col("most.component").alias("main"), (F.col("members") - F.col("most.members")).alias("outside")),
        "unsettled-shingles",
    )


def _central_sets(there: DataFrame) -> DataFrame:
    """For the largest groups at crowded shingles, the set with the largest share of the group's shingles.

    Only groups are listed where comparing all sets takes more steps than all differences from that set.
    """
    sets = there.groupBy("main", "digest").agg(
        F.sum("outside").alias("meetings"), F.max("size").alias("size"), F.count("*").alias("shingles"), F.max("component").alias("component")
    )
    hub = F.when(F.col("component") == F.col("main"), F.struct(F.col("shingles") / F.col("size"), "digest", "size"))
    groups = sets.groupBy("main").agg(
        F.max(hub).alias("hub"), F.sum("meetings").alias("meetings"), F.sum("size").alias("sizes"), F.count("*").alias("sets")
    )
    worth = groups.where(F.col("meetings") > F.col("sizes") + F.col("sets") * F.col("hub.size"))
    return saved(worth.select("main", F.col("hub.digest").alias("b")), "central-sets")


def _central_pairs(there: DataFrame, central: DataFrame) -> DataFrame:
    """The sets at crowded shingles (a) with the central set (b) of the largest group there."""
    sets = there.select(F.col("digest").alias("a"), "component", "main").distinct()
    return saved(sets.join(broadcast_up_to(central, 1_000_000), "main").where("a <> b").select("a", "b", "component"), "central-pairs")


def _pairs_alike(differences: DataFrame, percent: int, marks: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of sets in different groups so far that may differ from a hub in enough of the same shingles.

    At the first difference that two sets have in common, what is left of the
    shorter rest bounds how many they share. So do the parts of the hash range
    where only one of them differs, if columns with such `marks` are named.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        columns = {"a": name, **{column: f"{column}_{name}" for column in ("component", "size", "place", "apart", "linked", *marks)}}
        return rows.select(F.col("b").alias("hub"), "shingle", *[F.col(column).alias(alias) for column, alias in columns.items()])

    def shared_at_most(own: str, other: str) -> Column:
        alone = [F.bit_count(F.col(f"{name}_{own}").bitwiseAND(F.bitwise_not(f"{name}_{other}"))) for name in marks]
        return F.col(f"apart_{own}") - sum(alone, F.lit(0))

    rest = F.least(F.col("apart_a") - F.col("place_a"), F.col("apart_b") - F.col("place_b"))
    rest = F.least(rest, shared_at_most("a", "b"), shared_at_most("b", "a"))
    needed = (100 + percent) * (F.col("apart_a") + F.col("apart_b")) - (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return (
        side(differences.where("not linked"), "a")
        .join(side(differences.where("near"), "b"), ["hub", "shingle"])
        .where("component_a <> component_b and (linked_b or a < b)")
        .where(2 * (100 + percent) * rest >= needed)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _pairs_apart(members: DataFrame, unsettled: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets in different groups so far that meet at these shingles and whose prefixes have enough in common.

    Of the set whose prefix ends first in the common order, only what follows
    its prefix can add to the shingles that both prefixes hold, so those are
    counted and pairs that cannot reach the least overlap are dropped. A pair
    that also meets at a shingle left out here may be missing.
    """
    main = unsettled.select("shingle", "main")
    apart = _side(members, "a", F.col("component").alias("group_a")).join(main, "shingle").where("group_a <> main")
    # Two sets outside the main group meet both ways round; one of them counts.
    met = apart.join(_side(members, "b", F.col("component").alias("group_b")), "shingle").where(
        "group_a <> group_b and (group_b = main or a < b)"
    )
    larger = F.greatest("size_a", "size_b").cast("long")
    behind_prefix = F.ceil(percent * larger / 100) - 1
    missing = percent * (F.col("size_a") + F.col("size_b")) - (100 + percent) * behind_prefix
    return (
        met.where(percent * larger <= 100 * F.least("size_a", "size_b"))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), missing.alias("missing"))
        .agg(F.count("*").alias("common"), F.max(_may_link(percent)).alias("possible"))
        .where(F.col("possible") & ((100 + percent) * F.col("common") >= F.col("missing")))
        .select("a", "b")
    )


def drop_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; columns unchanged.

    Documents without words and documents without a doc_id stay.
    """
    others = near_copies(docs, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(others, docs["doc_id"] == others["copy_id"], "left_anti")
