"""Quality checks as data, evaluated in one aggregation.

A check is a name, a violation predicate and a failure message. A row fails
a check only when the predicate is TRUE; a NULL predicate is no violation.
All checks of a suite are counted in a single ``groupBy().agg()`` so the
input is read once, and a report row per check is produced with ``inline``.
The same code judges one micro-batch (no grouping) or every landing batch
at once (grouped by ``landing_batch``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.columns import non_empty_array


@dataclass(frozen=True)
class Check:
    name: str
    violation: Column
    message: str  # failure text; "{n}" stands for failed_rows


ALLOWED_FLAG = "_allowed"


def _null(c: str) -> Check:
    return Check(f"{c}_not_null", F.col(c).isNull(), "{n} null values found in '" + c + "'")


@cache
def bar_checks() -> list[Check]:
    """The seven bar checks, in suite order.

    ``valid_symbols`` needs the ``_allowed`` marker added by :func:`with_allow_flag`.
    """
    # Check names and failure messages exactly as the quality suite reports them.
    return [
        _null("symbol"),
        _null("date"),
        _null("open"),
        _null("close"),
        Check(
            "prices_positive",
            (F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0),
            "{n} rows with non-positive prices found",
        ),
        Check("high_gte_low", F.col("high") < F.col("low"), "{n} rows where high < low (invalid price range)"),
        Check(
            "valid_symbols",
            F.col("symbol").isNotNull() & F.col(ALLOWED_FLAG).isNull(),
            "{n} rows with unexpected stock symbols",
        ),
    ]


@cache
def summary_checks_list() -> list[Check]:
    """The three checks of the per-symbol averages table, in suite order."""
    # Names as the averages-table suite registers them; messages follow the bar checks' wording.
    return [
        _null("symbol"),
        Check("avg_close_positive", F.col("avg_close") <= 0, "{n} rows with non-positive avg_close"),
        Check("avg_open_positive", F.col("avg_open") <= 0, "{n} rows with non-positive avg_open"),
    ]


# Check names in suite order: the seven bar checks and the three averages-table checks.
BAR_CHECK_NAMES = (
    "symbol_not_null",
    "date_not_null",
    "open_not_null",
    "close_not_null",
    "prices_positive",
    "high_gte_low",
    "valid_symbols",
)
SUMMARY_CHECK_NAMES = ("symbol_not_null", "avg_close_positive", "avg_open_positive")

# Columns of the per-bar violation flags, named for what they flag.
VIOLATION_COLUMNS = {
    "symbol_not_null": "symbol_null",
    "date_not_null": "date_null",
    "open_not_null": "open_null",
    "close_not_null": "close_null",
    "prices_positive": "non_positive",
    "high_gte_low": "high_below_low",
    "valid_symbols": "not_allowed",
}


def allow_list(tracked: DataFrame) -> DataFrame:
    """Allowed symbols: active tracked symbols, trimmed, without empty results.

    Case is kept as stored. The table is configuration (a few thousand rows at
    most), so later joins broadcast it.
    """
    return (
        tracked.where(F.col("active"))
        .select(F.regexp_replace("symbol", r"^\s+|\s+$", "").alias("symbol"))
        .where(F.length("symbol") > 0)
        .distinct()
    )


def require_nonempty(allow: DataFrame) -> DataFrame:
    """Fail rather than allow nothing when the allow-list is empty."""
    if allow.isEmpty():
        raise ValueError("the symbol allow-list is empty; refusing to reject every bar")
    return allow


def with_allow_flag(bars: DataFrame, allow: DataFrame) -> DataFrame:
    """Mark bars whose symbol, exactly as sent, is on the allow-list.

    Spark broadcasts the allow-list while it is small, so the bars are not shuffled.
    """
    marker = allow.select("symbol", F.lit(True).alias(ALLOWED_FLAG))
    return bars.join(marker, "symbol", "left")


def with_violation_flags(bars: DataFrame, allow: DataFrame) -> DataFrame:
    """Add one boolean column per bar check, TRUE only when the violation is TRUE."""
    flagged = with_allow_flag(bars, allow)
    cols = [F.coalesce(c.violation, F.lit(False)).alias(VIOLATION_COLUMNS[c.name]) for c in bar_checks()]
    return flagged.select(*bars.columns, *cols)


def own_violations() -> Column:
    """Names of the bar checks a flagged bar violates, in suite order."""
    return non_empty_array(
        *[F.when(F.col(VIOLATION_COLUMNS[n]), F.lit(n)) for n in BAR_CHECK_NAMES]
    )


def any_violation() -> Column:
    flags = [F.col(v) for v in VIOLATION_COLUMNS.values()]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def failed_col(name: str) -> str:
    return f"failed_{name}"


def count_checks(
    df: DataFrame,
    checks: Sequence[Check],
    group_cols: Sequence[str] = (),
    scope: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: ``total_rows`` in scope and ``failed_<check>`` per check.

    ``scope`` restricts which rows are judged (for example, kept bars only)
    while ``extra`` aggregates ride along in the same pass.
    """
    in_scope = F.lit(True) if scope is None else scope
    aggs = [F.count_if(in_scope).alias("total_rows")]
    aggs += [F.count_if(in_scope & c.violation).alias(failed_col(c.name)) for c in checks]
    return df.groupBy(*group_cols).agg(*aggs, *extra)


def _message(template: str, failed: Column) -> Column:
    return F.when(failed == 0, F.lit("OK")).otherwise(
        F.format_string(template.replace("{n}", "%d"), failed)
    )


def report_rows(counts: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot check counts into one report row per check, with its order."""
    rows = []
    for order, c in enumerate(checks, start=1):
        failed = F.col(failed_col(c.name))
        rows.append(
            F.struct(
                F.lit(order).alias("check_order"),
                F.lit(c.name).alias("check"),
                F.col("total_rows").alias("total_rows"),
                failed.alias("failed_rows"),
                (failed == 0).alias("passed"),
                _message(c.message, failed).alias("message"),
            )
        )
    return counts.select(*group_cols, F.inline(F.array(*rows)))


def suite_report_of(bars: DataFrame, allow: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """All seven bar checks over the given bars, as report rows in suite order."""
    checks = bar_checks()
    counts = count_checks(with_allow_flag(bars, allow), checks, group_cols)
    return report_rows(counts, checks, group_cols)


def verdict(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Whether every check of a report passed, per group."""
    return report.groupBy(*group_cols).agg(F.bool_and("passed").alias("passed"))


def summary_report_of(averages: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The three averages-table checks over per-symbol averages, as report rows."""
    checks = summary_checks_list()
    return report_rows(count_checks(averages, checks, group_cols), checks, group_cols)
