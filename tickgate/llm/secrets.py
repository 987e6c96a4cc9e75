"""Secret scan: credential-like values in texts, told apart by who else holds them.

Three patterns find candidate values with their positions. The hash of each
value is then counted over the whole corpus by distinct repositories and
owners: a value that several owners hold is an example that people copy, while
a value of one owner looks like a live credential. Live values are also
reported where the same value stands bare, outside any of the patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.llm.storage import saved

# Kind, pattern, group that holds the value, characters the value needs.
PATTERNS = (
    (
        "assign",
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    # Tokens with a digit, whole or what follows a "=" or "/" in them; reported only where their value is a live
    # credential found by the others. Plain words are left out: a password that is one says nothing about its other uses.
    ("bare", r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-]", 0, 8),
    (
        "part",
        r"(?<==)(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9+/_=-]=?"
        r"|(?<=/)(?=[A-Za-z+_.-]*+[0-9])[A-Za-z0-9+_.-]{7,}[A-Za-z0-9+_=-]=?",
        0,
        8,
    ),
)
KINDS = [kind for kind, *_ in PATTERNS]
BARE = KINDS.index("bare")
# Values held by at least so many owners are examples.
EXAMPLE_OWNERS = 3


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Pieces between the matches, the matches and their values, in order; null if there is no match."""
    regex = F.lit(pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    tagged = F.transform(
        found,
        lambda item, place: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            place.alias("place"),
            F.length(item["before"]).alias("gap"),
            F.length(item["match"]).alias("size"),
            item["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), tagged)


def _candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Every match with its position in code points; a document without matches has one row without a kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,size:int,value:string>>")
    matches = F.concat(none, *[F.coalesce(_matches(text, kind, pattern, group), none) for kind, pattern, group, _ in PATTERNS])
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(least) for *_, least in PATTERNS]), F.col("kind") + 1)
    return (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text",
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
        )
        .select(
            "row",
            "doc_id",
            "owner",
            "repository",
            F.explode_outer(F.filter(matches, lambda match: match["size"].isNotNull())).alias("match"),
        )
        .select("row", "doc_id", "owner", "repository", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .withColumn("found", F.length("value") >= least)
        .select(
            "row",
            "doc_id",
            "owner",
            "repository",
            F.when(F.col("found"), F.least("kind", F.lit(BARE))).alias("kind"),
            (F.col("end") - F.col("size")).alias("start"),
            "end",
            # A full stop behind a value ends the sentence. Rows without a value have keys of their own, so no task gets them all.
            F.when(F.col("found"), F.sha2(F.rtrim("value", F.lit(".")), 256)).otherwise(F.col("row").cast("string")).alias("value_sha256"),
        )
    )


def secret_ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every value that a credential pattern found, by the hash of the value."""
    return (
        candidates.where(F.col("kind") < BARE)
        .groupBy("value_sha256")
        .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    )


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, by start, then kind as listed."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    text = F.transform(
        F.array_sort(spans),
        lambda span: F.concat_ws(":", F.element_at(kinds, span["kind"] + 1), span["start"], span["end"]),
    )
    return F.array_join(text, ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document with the credential-like values in it.

    Returns doc_id; n_assign, n_access and n_hex, the spans that each pattern
    found; base_sha256, a digest of those spans; spans, which also lists bare
    repeats of live credentials; n_live and n_example, the spans whose value
    fewer than or at least `example_owners` owners hold. Positions count code
    points, the end exclusive. A null text has no spans; a value whose owner is
    unknown counts as live.
    """
    candidates = saved(_candidates(docs, owner, repository), "secret-candidates")
    bare = F.col("kind") == BARE
    place = Window.partitionBy("row").orderBy("start", "kind")
    before, after = place.rowsBetween(Window.unboundedPreceding, 0), place.rowsBetween(0, Window.unboundedFollowing)
    live = F.col("owners") < example_owners
    judged = (
        candidates.join(secret_ownership(candidates), "value_sha256", "left")
        .withColumn("covered_to", F.max(F.when(~bare, F.col("end"))).over(before))
        .withColumn("next_from", F.min(F.when(~bare, F.col("start"))).over(after))
        .withColumn(
            "kind",
            F.when(
                ~bare
                | (
                    live
                    & (F.coalesce("covered_to", F.lit(0)) <= F.col("start"))
                    & (F.coalesce("next_from", F.col("end")) >= F.col("end"))
                ),
                F.col("kind"),
            ),
        )
    )
    span = F.struct("start", "kind", "end")
    counts = [F.count_if(F.col("kind") == KINDS.index(kind)).alias(f"n_{kind}") for kind in KINDS[: BARE + 1]]
    return (
        judged.groupBy("row", "doc_id")
        .agg(
            *counts,
            F.collect_list(F.when(~bare, span)).alias("base"),
            F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("all"),
            F.count_if(F.col("kind").isNotNull() & live).alias("n_live"),
            F.count_if(F.col("kind").isNotNull() & ~live).alias("n_example"),
        )
        .select(
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
            _joined(F.col("all")).alias("spans"),
            "n_bare",
            "n_live",
            "n_example",
        )
    )
