"""Check catalogue and pass/fail history of both suites.

The catalogue holds one case per (table, check); a case is inserted only if
absent and never updated. The history holds one result per judged batch and
case, for blocked batches too, so a table's quality can be queried over time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.functions.columns import display_name
from tickgate.functions.sequence import dense_index
from tickgate.operators.checks import BAR_CHECK_NAMES, SUMMARY_CHECK_NAMES
from tickgate.schemas import ANALYTICS_SUITE, ANALYTICS_TABLE_FQN, STOCKS_SUITE, STOCKS_TABLE_FQN

# Free-text descriptions of the ten cases.
DESCRIPTIONS = {
    "symbol_not_null": "Every row carries a symbol.",
    "date_not_null": "Every bar carries its bar time.",
    "open_not_null": "Every bar carries an open price.",
    "close_not_null": "Every bar carries a close price.",
    "prices_positive": "Open, high, low and close are all greater than zero.",
    "high_gte_low": "The high of a bar is never below its low.",
    "valid_symbols": "Every symbol is on the allow-list of tracked symbols.",
    "avg_close_positive": "The average close of every symbol is greater than zero.",
    "avg_open_positive": "The average open of every symbol is greater than zero.",
}

CATALOGUE_COLUMNS = ("case_fqn", "suite_name", "table_fqn", "check_name", "display_name", "description")


def case_fqn(table_fqn: Column, check: Column) -> Column:
    return F.concat_ws(".", table_fqn, check)


def suite_cases(spark: SparkSession) -> DataFrame:
    """The ten cases of the two suites: seven on the bars table, three on the averages table."""
    rows = [(STOCKS_SUITE, STOCKS_TABLE_FQN, n, i) for i, n in enumerate(BAR_CHECK_NAMES, 1)]
    rows += [(ANALYTICS_SUITE, ANALYTICS_TABLE_FQN, n, i) for i, n in enumerate(SUMMARY_CHECK_NAMES, 1)]
    cases = spark.createDataFrame(rows, "suite_name string, table_fqn string, check_name string, check_order int")
    descriptions = F.create_map(*[x for k, v in DESCRIPTIONS.items() for x in (F.lit(k), F.lit(v))])
    return cases.select(
        case_fqn(F.col("table_fqn"), F.col("check_name")).alias("case_fqn"),
        "suite_name",
        "table_fqn",
        "check_name",
        display_name(F.col("check_name")).alias("display_name"),
        descriptions[F.col("check_name")].alias("description"),
    )


def missing_cases(spark: SparkSession, catalogue: DataFrame) -> DataFrame:
    """Cases of the two suites whose case_fqn is not yet in the catalogue (exact match)."""
    return suite_cases(spark).join(catalogue.select("case_fqn"), "case_fqn", "left_anti")


def catalogue_rows(new_cases: DataFrame, clock_ms: Column | None = None) -> DataFrame:
    """New cases shaped as catalogue rows, stamped with the registration time."""
    ms = clock_ms if clock_ms is not None else F.unix_millis(F.current_timestamp())
    return new_cases.select(*CATALOGUE_COLUMNS, ms.cast("long").alias("created_ms"))


def register_missing(spark: SparkSession, catalogue: DataFrame, path: str) -> DataFrame:
    """Append the suite cases that neither ``catalogue`` nor the table at ``path`` has, and return them.

    Running it again over the same table appends and returns nothing.
    """
    try:
        known = catalogue.select("case_fqn").unionAll(spark.read.parquet(path).select("case_fqn"))
    except AnalysisException:  # nothing registered there yet
        known = catalogue
    # Ten cases at most, held as plain rows so that the append cannot change them.
    rows = catalogue_rows(missing_cases(spark, known))
    fresh = spark.createDataFrame(rows.collect(), rows.schema)
    fresh.write.mode("append").parquet(path)
    return fresh


def result_records(report: DataFrame, table_fqn: str, clock_ms: Column | None = None) -> DataFrame:
    """History rows for a check report: case, status, result message and time."""
    ms = clock_ms if clock_ms is not None else F.unix_millis(F.current_timestamp())
    return report.select(
        "landing_batch",
        F.lit(table_fqn).alias("table_fqn"),
        case_fqn(F.lit(table_fqn), F.col("check")).alias("case_fqn"),
        "check",
        F.when(F.col("passed"), F.lit("Success")).otherwise(F.lit("Failed")).alias("status"),
        F.col("message").alias("result"),
        ms.cast("long").alias("timestamp_ms"),
    )


def quality_history(bar_report: DataFrame, summary_report: DataFrame, clock_ms: Column | None = None) -> DataFrame:
    """Ten history rows per judged batch: seven bar checks and three averages checks."""
    return result_records(bar_report, STOCKS_TABLE_FQN, clock_ms).unionByName(
        result_records(summary_report, ANALYTICS_TABLE_FQN, clock_ms)
    )


def check_pass_rates(history: DataFrame) -> DataFrame:
    """Per case: batches judged, batches failed, pass rate and the last failed batch."""
    failed = F.col("status") == "Failed"
    return (
        history.groupBy("case_fqn", "check")
        .agg(
            F.count(F.lit(1)).alias("judged"),
            F.count_if(failed).alias("failed"),
            F.max(F.when(failed, F.col("landing_batch"))).alias("last_failed_batch"),
        )
        .select(
            "case_fqn",
            "check",
            "judged",
            "failed",
            ((F.col("judged") - F.col("failed")) / F.col("judged")).cast("double").alias("pass_rate"),
            "last_failed_batch",
        )
    )


def check_failure_streaks(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Longest run of consecutive judged batches in which each bar check failed.

    Judged batches are numbered in order; a run of failures is an island
    where the judged-batch number minus the failure's own number within its
    check is constant. Both numberings are bucketed scans, never one task.
    """
    judged = dense_index(report.select("landing_batch").distinct(), "landing_batch", index_col="judged_idx")
    fails = report.where(~F.col("passed")).select("landing_batch", "check").join(judged, "landing_batch")
    fails = dense_index(fails, "landing_batch", partition_cols=["check"], index_col="fail_idx")
    islands = fails.groupBy("check", (F.col("judged_idx") - F.col("fail_idx")).alias("island")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("landing_batch").alias("start"),
        F.max("landing_batch").alias("end"),
    )
    best = islands.groupBy("check").agg(
        F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), -F.col("start"))).alias("b")
    )
    names = spark.createDataFrame([(n, i) for i, n in enumerate(BAR_CHECK_NAMES, 1)], "check string, check_order int")
    return (
        names.join(best, "check", "left")
        .select(
            "check",
            F.coalesce(F.col("b.length"), F.lit(0)).cast("long").alias("longest"),
            F.col("b.start").alias("streak_start"),
            F.col("b.end").alias("streak_end"),
        )
    )
