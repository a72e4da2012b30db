"""Table names, enum domains, defaults and keys of the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

# Default point in time for look-backs and for stamping writes.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)

MONEY = T.DecimalType(10, 4)

# Enumerated column domains of the stored tables.
ASSET_TYPES = ["STOCK", "OPTION", "FOREX", "CRYPTO"]
ORDER_TYPES = ["MARKET", "LIMIT", "STOP", "STOP_LIMIT"]
SIDES = ["BUY", "SELL"]
TRADE_STATUSES = ["PENDING", "FILLED", "CANCELLED", "REJECTED"]
ALERT_STATUSES = ["TRIGGERED", "RESOLVED"]
NOTIFICATION_TYPES = ["EMAIL", "SLACK", "WEBHOOK"]
DELIVERY_STATUSES = ["SENT", "FAILED"]

# Vendor asset classes and the stored data_type each maps to.
ASSET_CLASS_TO_TYPE = {
    "stocks": "STOCK",
    "options": "OPTION",
    "forex": "FOREX",
    "crypto": "CRYPTO",
}

# Natural key of a price bar.
BAR_KEY = ["symbol", "timestamp", "data_type"]

# Every table a snapshot covers.
MARKET_TABLES = [
    "symbols",
    "market_data",
    "ticks",
    "users",
    "strategies",
    "trades",
    "vendor_responses",
    "system_metrics",
    "query_log",
    "alert_thresholds",
    "notification_settings",
    "alert_history",
]

# Table groups for storage statistics.
TABLE_GROUPS = {
    "Core": ["users", "strategies", "trades"],
    "Market Data": ["market_data", "symbols", "ticks", "vendor_responses"],
    "Analysis": ["system_metrics", "query_log"],
    "Alerting": ["alert_thresholds", "notification_settings", "alert_history"],
}

# Retention of the monitoring tables: table -> (time column, days kept).
MONITORING_RETENTION = {
    "query_log": ("timestamp", 30),
    "system_metrics": ("timestamp", 90),
    "alert_history": ("created_at", 180),
}

# Columns of a stored bar, in table order.
BAR_COLUMNS = [
    "id",
    "symbol",
    "timestamp",
    "data_type",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "vwap",
    "number_of_trades",
    "source",
    "created_at",
    "updated_at",
]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("open", MONEY),
        T.StructField("high", MONEY),
        T.StructField("low", MONEY),
        T.StructField("close", MONEY),
        T.StructField("volume", T.LongType()),
        T.StructField("vwap", MONEY),
        T.StructField("number_of_trades", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

VENDOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("range_from", T.DateType()),
        T.StructField("range_to", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)
