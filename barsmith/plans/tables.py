"""Jobs for the generic table operations, with their defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import tables as T
from barsmith.schemas import DEFAULT_AS_OF
from barsmith.session import run_folder
from barsmith.sources.tables import read_table


def select_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled buy orders."""
    trades = read_table(spark, tables_dir, "trades")
    return T.select_where(trades, {"status": "FILLED", "side": "BUY"}).select(
        "id", "symbol", "side", "status", "quantity", "price"
    )


def row_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.row_exists(read_table(spark, tables_dir, "trades"), {"status": "EXPIRED"})


def select_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = read_table(spark, tables_dir, "trades").select("id", "status")
    return T.select_one(trades, {"status": "REJECTED"}, order=["id"])


def history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = read_table(spark, tables_dir, "system_metrics").select("id", "metric_name", "metric_value", "metadata", "timestamp")
    return T.history_lookup(metrics, {"metric_name": "cpu_usage"}).select(
        "position", "id", "metric_value", "metadata", "timestamp"
    )


def paginate(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = read_table(spark, tables_dir, "trades").select("id", "created_at")
    return T.paginate(trades, ["created_at", "id"], limit=50, offset=100).select("position", "id", "created_at")


def update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancel pending orders; stores the new table and records the count of
    changed rows in the returned frame's ``rows_changed`` attribute."""
    trades = read_table(spark, tables_dir, "trades")
    obs = Observation("update_where")
    updated = T.update_where(trades, {"status": "PENDING"}, {"status": "CANCELLED"}, DEFAULT_AS_OF, observation=obs)
    out = run_folder(spark, "update_where") + "/trades"
    updated.write.parquet(out)
    result = spark.read.parquet(out).select("id", "status", "updated_at")
    result.rows_changed = obs.get["rows_changed"]
    return result


def delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rejected orders; stores the new table and records the count of
    removed rows."""
    trades = read_table(spark, tables_dir, "trades")
    obs = Observation("delete_where")
    kept = T.delete_where(trades, {"status": "REJECTED"}, observation=obs)
    out = run_folder(spark, "delete_where") + "/trades"
    kept.write.parquet(out)
    result = spark.read.parquet(out).select("id", "status")
    result.rows_removed = obs.get["rows_removed"]
    return result


def upsert_alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set each alerted metric's rule to its latest alert value, at '>='."""
    rules = read_table(spark, tables_dir, "alert_thresholds")
    alerts = read_table(spark, tables_dir, "alert_history")
    latest = alerts.groupBy("metric_name").agg(
        F.max_by("value", F.struct("created_at", "id")).alias("threshold")
    ).withColumn("comparison", F.lit(">="))
    result = T.upsert(rules, latest, ["metric_name"], ["threshold", "comparison"],
                      {"created_at": F.lit(DEFAULT_AS_OF).cast("timestamp")})
    out = run_folder(spark, "upsert_alert_thresholds") + "/alert_thresholds"
    result.write.parquet(out)
    return spark.read.parquet(out).select("metric_name", "id", "threshold", "comparison", "created_at")


def upsert_notification_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure an active e-mail channel for every rule's metric."""
    settings = read_table(spark, tables_dir, "notification_settings")
    rules = read_table(spark, tables_dir, "alert_thresholds")
    changes = rules.select("metric_name").distinct().select(
        "metric_name", F.lit("EMAIL").alias("notification_type"),
        F.lit('{"to": ["ops@example.org"]}').alias("config"), F.lit(True).alias("is_active"),
    )
    result = T.upsert(settings, changes, ["metric_name", "notification_type"], ["config", "is_active"],
                      {"created_at": F.lit(DEFAULT_AS_OF).cast("timestamp")})
    out = run_folder(spark, "upsert_notification_settings") + "/notification_settings"
    result.write.parquet(out)
    return spark.read.parquet(out).select("metric_name", "notification_type", "id", "config", "is_active", "created_at")


SELECT_WHERE_SQL = """
SELECT id, symbol, side, status, quantity, price FROM trades WHERE status = 'FILLED' AND side = 'BUY'
"""

ROW_EXISTS_SQL = "SELECT EXISTS (SELECT 1 FROM trades WHERE status = 'EXPIRED') AS found"

HISTORY_LOOKUP_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS position, id, metric_value, metadata, "timestamp"
FROM system_metrics WHERE metric_name = 'cpu_usage'
"""

PAGINATE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at, id) AS position, id, created_at FROM trades
) WHERE position > 100 AND position <= 150
"""

UPDATE_WHERE_SQL = """
SELECT id,
       CASE WHEN status = 'PENDING' THEN 'CANCELLED' ELSE status END AS status,
       CASE WHEN status = 'PENDING' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM trades
"""

DELETE_WHERE_SQL = "SELECT id, status FROM trades WHERE NOT coalesce(status = 'REJECTED', false)"

UPSERT_ALERT_THRESHOLDS_SQL = """
WITH latest AS (
  SELECT metric_name, arg_max(value, (created_at, id)) AS threshold FROM alert_history GROUP BY metric_name
),
new_keys AS (
  SELECT metric_name, threshold,
         (SELECT coalesce(max(id), 0) FROM alert_thresholds) + row_number() OVER (ORDER BY metric_name) AS id
  FROM latest WHERE metric_name NOT IN (SELECT metric_name FROM alert_thresholds)
)
SELECT r.metric_name, r.id, coalesce(l.threshold, r.threshold) AS threshold,
       CASE WHEN l.metric_name IS NOT NULL THEN '>=' ELSE r.comparison END AS comparison, r.created_at
FROM alert_thresholds r LEFT JOIN latest l USING (metric_name)
UNION ALL
SELECT metric_name, id, threshold, '>=', TIMESTAMPTZ '2025-01-01 00:00:00+00' FROM new_keys
"""

UPSERT_NOTIFICATION_SETTINGS_SQL = """
WITH ch AS (SELECT DISTINCT metric_name, 'EMAIL' AS notification_type FROM alert_thresholds),
new_keys AS (
  SELECT metric_name, notification_type,
         (SELECT coalesce(max(id), 0) FROM notification_settings) + row_number() OVER (ORDER BY metric_name, notification_type) AS id
  FROM ch WHERE NOT EXISTS (
    SELECT 1 FROM notification_settings s WHERE s.metric_name = ch.metric_name AND s.notification_type = ch.notification_type)
)
SELECT s.metric_name, s.notification_type, s.id,
       CASE WHEN ch.metric_name IS NOT NULL THEN '{"to": ["ops@example.org"]}' ELSE s.config END AS config,
       CASE WHEN ch.metric_name IS NOT NULL THEN true ELSE s.is_active END AS is_active,
       s.created_at
FROM notification_settings s LEFT JOIN ch USING (metric_name, notification_type)
UNION ALL
SELECT metric_name, notification_type, id, '{"to": ["ops@example.org"]}', true, TIMESTAMPTZ '2025-01-01 00:00:00+00'
FROM new_keys
"""
