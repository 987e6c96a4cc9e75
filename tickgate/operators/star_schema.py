"""Star schema of the accepted history: price facts with stock, date and time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.schemas import PRICES


def price_facts(versions: DataFrame) -> DataFrame:
    """One fact per bar; its keys are the digits of the day (yyyyMMdd) and of the clock time (HHmmss)."""
    at = F.col("bar_time")
    return versions.select(
        "symbol",
        (F.year(at) * 10000 + F.month(at) * 100 + F.dayofmonth(at)).alias("date_id"),
        (F.hour(at) * 10000 + F.minute(at) * 100 + F.second(at)).alias("time_id"),
        *PRICES,
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    key = F.col("date_id")
    day = F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
    days = facts.select("date_id").distinct().withColumn("day", day)
    return days.select("date_id", "day", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday"))


def time_dimension(facts: DataFrame) -> DataFrame:
    """Clock times as text HH:mm:ss."""
    text = F.regexp_replace(F.lpad(F.col("time_id").cast("string"), 6, "0"), "^(..)(..)(..)$", "$1:$2:$3")
    return facts.select("time_id").distinct().withColumn("time_of_day", text)


def stock_dimension(facts: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every symbol of the facts, with the company of the tracked symbol that equals it without outer white space."""
    companies = tracked.groupBy(F.regexp_replace("symbol", r"^\s+|\s+$", "").alias("symbol")).agg(F.max("company").alias("company"))
    return facts.select("symbol").distinct().join(companies, "symbol", "left")
