"""Jobs over the accepted-bars table: deduplication, roll-ups, indicators, coverage, merge.

Most start from the latest version of each bar (``bars_latest_version``).
Each ``*_SQL`` constant states the same result in DuckDB SQL over the landed
tables registered as views under their names; the test suite compares them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.functions.columns import bar_time, content_id
from tickgate.operators import bars as br
from tickgate.operators import messages as msg
from tickgate.operators import monitoring as mon
from tickgate.operators import payloads as pl
from tickgate.operators import star_schema as star
from tickgate.plans import gate_jobs
from tickgate.schemas import PRICES
from tickgate.session import new_run_dir
from tickgate.sources import sinks, tables

# Accepted bars whose date parses, with their bar time, in DuckDB.
TIMED_BARS_SQL = """SELECT * FROM (
      SELECT *, try_strptime(
          CASE WHEN substr(date, 11, 1) = 'T'
               THEN substr(date, 1, 10) || ' ' || substr(date, 12, 8)
               ELSE substr(date, 1, 19) END, '%Y-%m-%d %H:%M:%S') AS bar_time
      FROM loaded_bars) t
    WHERE bar_time IS NOT NULL
      AND regexp_full_match(CASE WHEN substr(date, 11, 1) = 'T'
               THEN substr(date, 1, 10) || ' ' || substr(date, 12, 8)
               ELSE substr(date, 1, 19) END,
          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"""

# The latest version of every accepted bar.
LATEST_VERSION_CTE = f"""
latest AS (
  SELECT symbol, bar_time, id, open, high, low, close, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, bar_time ORDER BY loaded_at DESC, id DESC NULLS LAST) AS rn
    FROM ({TIMED_BARS_SQL})) r
  WHERE rn = 1)
"""


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return br.latest_versions(tables.loaded_bars(spark, root))


def bars_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(spark, root)


BARS_LATEST_VERSION_SQL = f"WITH {LATEST_VERSION_CTE} SELECT * FROM latest"


def history_symbol_averages(spark: SparkSession, root: str) -> DataFrame:
    return br.history_averages(latest_versions(spark, root))


def daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return br.daily_ohlc(latest_versions(spark, root)).select(
        "symbol", "day", "open", "high", "low", "close", "bars"
    )


# DuckDB's max/min order NaN above numbers too; arg_min/arg_max pick by bar time.
DAILY_OHLC_SQL = f"""WITH {LATEST_VERSION_CTE}
SELECT symbol, CAST(bar_time AS DATE) AS day,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) AS close, count(*) AS bars
FROM latest GROUP BY 1, 2"""


def hourly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return br.hourly_ohlc(latest_versions(spark, root)).select(
        "symbol", "hour_start", "open", "high", "low", "close", "bars"
    )


HOURLY_OHLC_SQL = f"""WITH {LATEST_VERSION_CTE}
SELECT symbol, date_trunc('hour', bar_time) AS hour_start,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) AS close, count(*) AS bars
FROM latest GROUP BY 1, 2"""


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    return br.latest_close(latest_versions(spark, root), gate_jobs.allowed_symbols(spark, root))


LATEST_CLOSE_SQL = f"""WITH {LATEST_VERSION_CTE},
allow AS (SELECT DISTINCT trim(symbol) AS symbol FROM tracked_symbols WHERE active AND length(trim(symbol)) > 0)
SELECT l.symbol, max(bar_time) AS bar_time, arg_max(close, bar_time) AS close,
       bool_or(a.symbol IS NOT NULL) AS tracked
FROM latest l LEFT JOIN allow a ON l.symbol = a.symbol GROUP BY 1"""


def daily_close_returns(spark: SparkSession, root: str) -> DataFrame:
    return br.daily_close_returns(br.daily_ohlc(latest_versions(spark, root)))


DAILY_CLOSE_RETURNS_SQL = f"""WITH {LATEST_VERSION_CTE},
daily AS (SELECT symbol, CAST(bar_time AS DATE) AS day, arg_max(close, bar_time) AS close FROM latest GROUP BY 1, 2),
paired AS (SELECT symbol, day, lag(day) OVER w AS prev_day, close, lag(close) OVER w AS prev_close
           FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, day, prev_day, close, prev_close,
       CASE WHEN close IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
            THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS ret
FROM paired WHERE prev_day IS NOT NULL"""


def market_movers(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest gainers and losers of every trading day."""
    daily = br.daily_ohlc(latest_versions(spark, root))
    return br.market_movers(br.daily_close_returns(daily), daily.select("day").distinct())


MARKET_MOVERS_SQL = f"""WITH returns AS ({DAILY_CLOSE_RETURNS_SQL}),
days AS (SELECT DISTINCT CAST(bar_time AS DATE) AS day FROM ({BARS_LATEST_VERSION_SQL})),
calendar AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM days),
moved AS (SELECT r.*, CASE WHEN ret > 0 THEN 'gainer' ELSE 'loser' END AS side
          FROM returns r JOIN calendar c ON r.day = c.day AND r.prev_day = c.prev_day
          WHERE isfinite(ret) AND ret <> 0)
SELECT day, side, row_number() OVER (PARTITION BY day, side ORDER BY abs(ret) DESC, symbol) AS place,
       symbol, prev_close, close, ret
FROM moved QUALIFY place <= 10"""


def trailing_hour_mean_close(spark: SparkSession, root: str) -> DataFrame:
    return br.trailing_hour_mean_close(latest_versions(spark, root))


TRAILING_HOUR_MEAN_CLOSE_SQL = f"""WITH {LATEST_VERSION_CTE}
SELECT symbol, bar_time,
       count(close) OVER w AS n, avg(CAST(close AS DOUBLE)) OVER w AS mean_close
FROM latest
WINDOW w AS (PARTITION BY symbol ORDER BY bar_time
             RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW)"""


def missing_bar_slots(spark: SparkSession, root: str) -> DataFrame:
    return br.missing_bar_slots(latest_versions(spark, root))


_SLOTS_CTE = f"""{LATEST_VERSION_CTE},
slot_days AS (
  SELECT DISTINCT symbol, CAST(bar_time AS DATE) AS day FROM latest
  WHERE second(bar_time) = 0
    AND hour(bar_time) * 60 + minute(bar_time) BETWEEN 570 AND 955
    AND (hour(bar_time) * 60 + minute(bar_time) - 570) % 5 = 0),
grid AS (
  SELECT symbol, day, CAST(day AS TIMESTAMP) + to_minutes(CAST(570 + 5 * s AS BIGINT)) AS slot_time
  FROM slot_days, range(0, 78) r(s))"""

MISSING_BAR_SLOTS_SQL = f"""WITH {_SLOTS_CTE}
SELECT g.symbol, g.day, g.slot_time FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = g.symbol AND l.bar_time = g.slot_time)"""


def forward_filled_bars(spark: SparkSession, root: str) -> DataFrame:
    return br.forward_filled_bars(latest_versions(spark, root))


FORWARD_FILLED_BARS_SQL = f"""WITH {_SLOTS_CTE},
j AS (SELECT g.symbol, g.slot_time, l.open, l.high, l.low, l.close, l.symbol IS NULL AS filled,
             (SELECT max_by(e.close, e.bar_time) FROM latest e
              WHERE e.symbol = g.symbol AND e.close IS NOT NULL
                AND e.bar_time >= CAST(g.day AS TIMESTAMP) AND e.bar_time < g.slot_time) AS prev
      FROM grid g LEFT JOIN latest l ON l.symbol = g.symbol AND l.bar_time = g.slot_time)
SELECT symbol, slot_time,
       CASE WHEN filled THEN prev ELSE open END AS open,
       CASE WHEN filled THEN prev ELSE high END AS high,
       CASE WHEN filled THEN prev ELSE low END AS low,
       CASE WHEN filled THEN prev ELSE close END AS close,
       filled
FROM j"""


def ewma_close(spark: SparkSession, root: str) -> DataFrame:
    return br.ewma_close(latest_versions(spark, root))


def intraday_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return br.intraday_drawdown(latest_versions(spark, root))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return br.realized_volatility(latest_versions(spark, root))


REALIZED_VOLATILITY_SQL = f"""WITH {LATEST_VERSION_CTE},
p AS (SELECT symbol, CAST(bar_time AS DATE) AS day, CAST(close AS DOUBLE) AS c,
             lag(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol, CAST(bar_time AS DATE) ORDER BY bar_time) AS pc
      FROM latest),
v AS (SELECT *, (c > 0 AND pc > 0 AND NOT isnan(c) AND NOT isnan(pc) AND isfinite(c) AND isfinite(pc)) AS ok FROM p)
SELECT symbol, day, count(*) FILTER (WHERE ok) AS returns,
       CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN sqrt(sum(CASE WHEN ok THEN ln(c / pc) ^ 2 END)) END AS rv
FROM v GROUP BY 1, 2"""


def price_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    return br.price_spike_alerts(latest_versions(spark, root))


def daily_symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    return br.daily_symbol_coverage(latest_versions(spark, root), gate_jobs.allowed_symbols(spark, root))


DAILY_SYMBOL_COVERAGE_SQL = f"""WITH {LATEST_VERSION_CTE},
allow AS (SELECT DISTINCT trim(symbol) AS symbol FROM tracked_symbols WHERE active AND length(trim(symbol)) > 0),
days AS (SELECT DISTINCT CAST(bar_time AS DATE) AS day FROM latest),
counts AS (SELECT CAST(bar_time AS DATE) AS day, symbol, count(*) AS bars FROM latest GROUP BY 1, 2)
SELECT d.day, a.symbol, coalesce(c.bars, 0) AS bars, coalesce(c.bars, 0) > 0 AS covered
FROM days d CROSS JOIN allow a LEFT JOIN counts c ON c.day = d.day AND c.symbol = a.symbol"""


def stale_symbols(spark: SparkSession, root: str) -> DataFrame:
    return br.stale_symbols(latest_versions(spark, root), gate_jobs.allowed_symbols(spark, root))


STALE_SYMBOLS_SQL = f"""WITH {LATEST_VERSION_CTE},
allow AS (SELECT DISTINCT trim(symbol) AS symbol FROM tracked_symbols WHERE active AND length(trim(symbol)) > 0),
last AS (SELECT symbol, max(bar_time) AS last_bar_time FROM latest GROUP BY 1),
newest AS (SELECT max(CAST(bar_time AS DATE)) AS d FROM latest)
SELECT a.symbol, l.last_bar_time, CAST(datediff('day', CAST(l.last_bar_time AS DATE), n.d) AS INTEGER) AS days_behind,
       l.last_bar_time IS NULL OR datediff('day', CAST(l.last_bar_time AS DATE), n.d) >= 3 AS stale
FROM allow a LEFT JOIN last l ON l.symbol = a.symbol, newest n"""


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_close_quantiles(latest_versions(spark, root))


def duplicate_load_report(spark: SparkSession, root: str) -> DataFrame:
    """At-least-once duplication per symbol: rows, bars, repeated ids, restated bars, NULL ids."""
    loaded = tables.loaded_bars(spark, root).withColumn("bar_time", bar_time("date"))
    key = F.struct(F.col("bar_time"), F.when(F.col("bar_time").isNull(), F.col("date")).alias("raw"))
    level = loaded.groupBy("symbol", key.alias("bar"), "id").agg(F.count(F.lit(1)).alias("n"))
    per_symbol = level.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_ids"),
    )
    ids = (
        level.where(F.col("id").isNotNull())
        .groupBy("symbol", "id")
        .agg(F.sum("n").alias("n"))
        .groupBy("symbol")
        .agg(F.sum(F.col("n") - 1).cast("long").alias("repeated_id_rows"))
    )
    bars = (
        level.groupBy("symbol", "bar")
        .agg(F.count("id").alias("ids"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("bars"), F.count_if(F.col("ids") >= 2).alias("restated_bars"))
    )
    return (
        per_symbol.join(bars, "symbol")
        .join(ids, "symbol", "left")
        .select(
            "symbol",
            "rows",
            "bars",
            F.coalesce("repeated_id_rows", F.lit(0)).cast("long").alias("repeated_id_rows"),
            "restated_bars",
            "null_ids",
        )
    )


DUPLICATE_LOAD_REPORT_SQL = """WITH t AS (
  SELECT *, CASE WHEN substr(date, 11, 1) = 'T' THEN substr(date, 1, 10) || ' ' || substr(date, 12, 8)
                 ELSE substr(date, 1, 19) END AS head FROM loaded_bars),
k AS (SELECT *, CASE WHEN regexp_full_match(head, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(head, '%Y-%m-%d %H:%M:%S') END AS bt FROM t),
b AS (SELECT *, CASE WHEN bt IS NOT NULL THEN 't' || CAST(bt AS VARCHAR) ELSE 'r' || date END AS bar FROM k),
per_id AS (SELECT symbol, id, count(*) AS n FROM b WHERE id IS NOT NULL GROUP BY 1, 2),
per_bar AS (SELECT symbol, bar, count(DISTINCT id) AS ids FROM b GROUP BY 1, 2)
SELECT s.symbol, s.rows, pb.bars, coalesce(pi.rep, 0) AS repeated_id_rows, pb.restated_bars, s.null_ids
FROM (SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM b GROUP BY 1) s
JOIN (SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE ids >= 2) AS restated_bars FROM per_bar GROUP BY 1) pb
  ON pb.symbol = s.symbol
LEFT JOIN (SELECT symbol, sum(n - 1) AS rep FROM per_id GROUP BY 1) pi ON pi.symbol = s.symbol"""


def encode_bars(spark: SparkSession, root: str) -> DataFrame:
    return msg.encode_bars(tables.loaded_bars(spark, root))


def content_record_ids(spark: SparkSession, root: str) -> DataFrame:
    pairs = tables.loaded_bars(spark, root).select("symbol", "date").distinct()
    return pairs.withColumn("record_id", content_id())


CONTENT_RECORD_IDS_SQL = """SELECT symbol, date, sha256(symbol || chr(31) || date) AS record_id
FROM (SELECT DISTINCT symbol, date FROM loaded_bars)"""


ALLOW_LIST_SQL = """SELECT DISTINCT trim(symbol) AS symbol FROM tracked_symbols
WHERE active AND length(trim(symbol)) > 0"""


def merged_bars(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge: the newest source version of each bar replaces the target's; others are kept.

    ``source`` rows carry landing_batch, arrived_at, topic_part, msg_offset;
    the highest of those wins per (symbol, bar_time).
    """
    src = source.withColumn("bar_time", bar_time("date")).where(F.col("bar_time").isNotNull())
    order = F.struct("landing_batch", "arrived_at", "topic_part", "msg_offset")
    newest = src.groupBy("symbol", "bar_time").agg(F.max_by(F.struct("id", *PRICES), order).alias("s"))
    tgt = target.select("symbol", "bar_time", F.struct("id", *PRICES).alias("t"))
    joined = tgt.join(newest, ["symbol", "bar_time"], "full_outer")
    pick = F.when(F.col("s").isNotNull(), F.col("s")).otherwise(F.col("t"))
    return joined.select(
        "symbol",
        "bar_time",
        *[pick[c].alias(c) for c in ("id",) + PRICES],
        F.when(F.col("s").isNotNull(), F.lit("new")).otherwise(F.lit("kept")).alias("origin"),
    )


def upsert_accepted(spark: SparkSession, target_path: str, source: DataFrame) -> None:
    """Merge ``source`` into the day-partitioned target table, rewriting only the days it touches.

    Dynamic partition overwrite replaces just those days, so the rest of the
    table is neither read for writing nor rewritten. Rerunning with the same
    source leaves the table unchanged.
    """
    target = spark.read.parquet(target_path)
    src_days = (
        source.withColumn("day", F.to_date(bar_time("date")))
        .where(F.col("day").isNotNull())
        .select("day")
        .distinct()
    )
    touched = target.join(src_days, "day", "left_semi").drop("day", "origin")
    merged = merged_bars(touched, source).withColumn("day", F.to_date("bar_time"))
    # The merge reads the partitions it replaces; cut the lineage into the shared checkpoint folder first.
    merged = merged.checkpoint(eager=True)
    sinks.write_partitions(merged, target_path, ("day",))


def accepted_bars_upsert(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Merge the bars accepted from the landed stream into the accepted-bars table and return it."""
    path = target_path or new_run_dir(spark, "accepted-upsert")
    versions = latest_versions(spark, root).drop("loaded_at")
    initial = versions.withColumn("origin", F.lit("kept")).withColumn("day", F.to_date("bar_time"))
    sinks.write_partitions(initial, path, ("day",))
    source = gate_jobs.accepted_frame(spark, root, with_arrival=True)
    upsert_accepted(spark, path, source)
    return spark.read.parquet(path).select("symbol", "bar_time", "id", *PRICES, "origin")



# Averages rounded half away from zero on the shortest decimal text of the mean; NaN and NULL pass through.
HISTORY_SYMBOL_AVERAGES_SQL = f"""WITH {LATEST_VERSION_CTE},
m AS (SELECT symbol, count(*) AS bars,
             avg(CAST(open AS DOUBLE)) AS o, avg(CAST(high AS DOUBLE)) AS h,
             avg(CAST(low AS DOUBLE)) AS l, avg(CAST(close AS DOUBLE)) AS c
      FROM latest GROUP BY 1)
SELECT symbol, bars,
       CASE WHEN isnan(o) OR isinf(o) THEN o ELSE CAST(round(CAST(CAST(o AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS avg_open,
       CASE WHEN isnan(h) OR isinf(h) THEN h ELSE CAST(round(CAST(CAST(h AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS avg_high,
       CASE WHEN isnan(l) OR isinf(l) THEN l ELSE CAST(round(CAST(CAST(l AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS avg_low,
       CASE WHEN isnan(c) OR isinf(c) THEN c ELSE CAST(round(CAST(CAST(c AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS avg_close
FROM m"""


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    return br.version_history(tables.loaded_bars(spark, root))


BAR_VERSION_HISTORY_SQL = f"""WITH loads AS (
  SELECT * FROM ({TIMED_BARS_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time, loaded_at ORDER BY id DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR (open, high, low, close) IS DISTINCT FROM
         (lag(open) OVER w, lag(high) OVER w, lag(low) OVER w, lag(close) OVER w) AS starts
  FROM loads WINDOW w AS (PARTITION BY symbol, bar_time ORDER BY loaded_at))
SELECT symbol, bar_time, row_number() OVER w AS version, loaded_at AS known_from, lead(loaded_at) OVER w AS known_to,
       open, high, low, close
FROM compared WHERE starts WINDOW w AS (PARTITION BY symbol, bar_time ORDER BY loaded_at)"""


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    return br.return_correlations(daily_close_returns(spark, root))


RETURN_CORRELATIONS_SQL = f"""WITH r AS (SELECT * FROM ({DAILY_CLOSE_RETURNS_SQL}) WHERE isfinite(ret))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.prev_day = b.prev_day AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 2"""


def quote_history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    quotes = pl.latest_quote_closes(pl.parse_payloads(tables.quote_payloads(spark, root)))
    return br.reconciled_with_quotes(latest_versions(spark, root), quotes)


def star_schema_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the price and average facts with their dimensions, one folder each, and return the price facts joined to them."""
    out = out_dir or new_run_dir(spark, "star-schema")
    versions = latest_versions(spark, root)
    sinks.write_snapshot(star.price_facts(versions), f"{out}/fact_stock_prices")
    facts = spark.read.parquet(f"{out}/fact_stock_prices")
    derived = {
        "dim_stock": star.stock_dimension(facts, tables.tracked_symbols(spark, root)),
        "dim_date": star.date_dimension(facts),
        "dim_time": star.time_dimension(facts),
        "fact_stock_analytics": br.history_averages(facts),
    }
    sinks.run_concurrently([partial(sinks.write_snapshot, table, f"{out}/{name}") for name, table in derived.items()])
    for name, key in (("dim_stock", "symbol"), ("dim_date", "date_id"), ("dim_time", "time_id")):
        facts = facts.join(spark.read.parquet(f"{out}/{name}"), key)
    return facts.select("symbol", "date_id", "time_id", "company", "day", "time_of_day", *PRICES)
