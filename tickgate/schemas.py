"""Schemas and fixed names shared by every job.

The bar schema is applied on read and never inferred: every field is
nullable and prices are 32-bit floats, as the producer's messages promise.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICES = ("open", "high", "low", "close")

# The seven-field bar carried by every stream message.
BAR_FIELDS = ("id", "symbol", "date") + PRICES
BAR_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("id", "symbol", "date")]
    + [T.StructField(n, T.FloatType(), True) for n in PRICES]
)
BAR_DDL = "id string, symbol string, date string, open float, high float, low float, close float"

# Stream position columns kept next to a decoded bar.
POSITION_COLUMNS = ("topic_part", "msg_offset", "landing_batch")

# Landed stream records, as the landing job writes them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_part", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("landing_batch", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Landed quote-service responses.
PAYLOAD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("requested_symbol", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Keys of the quote document and of one series entry (the quote service's format).
META_KEY = "Meta Data"
SERIES_KEY = "Time Series (5min)"
PAYLOAD_PRICE_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close"}
PAYLOAD_VOLUME_KEY = "5. volume"
PAYLOAD_DDL = f"`{META_KEY}` map<string,string>, `{SERIES_KEY}` map<string,map<string,string>>"

# Accepted bars as a parquet table: decoded fields plus stream position.
ACCEPTED_COLUMNS = ("landing_batch", "topic_part", "msg_offset") + BAR_FIELDS

# Per-check report row.
REPORT_COLUMNS = ("check", "total_rows", "failed_rows", "passed", "message")

# Catalogue and history naming (qualified table names and suite names of the
# two checked tables, as the data catalogue knows them).
STOCKS_TABLE_FQN = "stock_market_mysql.stock_db.stock_db.stocks"
ANALYTICS_TABLE_FQN = "stock_market_mysql.stock_db.stock_db.stock_analytics"
STOCKS_SUITE = "stocks_quality_suite"
ANALYTICS_SUITE = "stock_analytics_quality_suite"

# Session of a trading day: 78 five-minute slots from 09:30 to 15:55.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_SLOTS = 78
SLOT_MINUTES = 5

# Zone of the exchange whose local time the bar times are written in.
EXCHANGE_ZONE = "America/New_York"
