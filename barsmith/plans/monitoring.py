"""Jobs over metrics, alerts, channels and the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.joins import with_scalars
from barsmith.operators import monitoring as M
from barsmith.plans.lifecycle import trim_tables
from barsmith.schemas import DEFAULT_AS_OF
from barsmith.session import run_folder
from barsmith.sources.tables import append_table, read_table


def metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metric_history(read_table(spark, tables_dir, "system_metrics")).select(
        "position", "id", "metric_value", "metadata", "timestamp"
    )


def active_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.active_alerts(read_table(spark, tables_dir, "alert_history")).select(
        "position", "id", "metric_name", "threshold", "value", "created_at"
    )


def check_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.check_alerts(read_table(spark, tables_dir, "system_metrics"), read_table(spark, tables_dir, "alert_thresholds"))


def record_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the current breaches to a copy of the alert history."""
    history = read_table(spark, tables_dir, "alert_history")
    breaches = M.check_alerts(read_table(spark, tables_dir, "system_metrics"), read_table(spark, tables_dir, "alert_thresholds"))
    new_rows = M.new_alert_rows(history, breaches, DEFAULT_AS_OF)
    out = run_folder(spark, "record_alerts") + "/alert_history"
    history.write.parquet(out)
    new_rows.select(*history.columns).write.mode("append").parquet(out)
    return spark.read.parquet(out).select(*history.columns)


def format_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.format_alert_messages(read_table(spark, tables_dir, "alert_history"))


def route_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outbox of pending notifications and return it."""
    outbox = M.route_notifications(read_table(spark, tables_dir, "alert_history"),
                                   read_table(spark, tables_dir, "notification_settings"))
    out = run_folder(spark, "route_notifications") + "/outbox"
    outbox.write.parquet(out)
    return spark.read.parquet(out)


def stand_in_deliveries(outbox: DataFrame) -> DataFrame:
    """Delivery outcomes for testing: SENT when alert_id + setting_id is even."""
    sent = (F.col("alert_id") + F.col("setting_id")) % 2 == 0
    return outbox.select(
        "alert_id", "setting_id",
        F.when(sent, F.lit("SENT")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(sent, F.lit(None).cast("string")).otherwise(F.lit("delivery failed")).alias("error_message"),
    )


def record_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log delivery outcomes of the outbox and mark the pending alerts sent."""
    alerts = read_table(spark, tables_dir, "alert_history")
    outbox = M.route_notifications(alerts, read_table(spark, tables_dir, "notification_settings"))
    history = M.delivery_history(outbox, stand_in_deliveries(outbox), DEFAULT_AS_OF)
    root = run_folder(spark, "record_deliveries")
    history.write.mode("append").parquet(root + "/notification_history")
    M.mark_sent(alerts).write.parquet(root + "/alert_history")
    return spark.read.parquet(root + "/notification_history")


def resolve_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the alerts whose id is divisible by 3 (a stand-in request)."""
    alerts = read_table(spark, tables_dir, "alert_history")
    request = alerts.select("id").where(F.col("id") % 3 == 0)
    return M.resolve_alerts(alerts, request).select("id", "status", "resolved_at", "notification_sent")


def query_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.query_stats(read_table(spark, tables_dir, "query_log"))


def aggregate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.aggregate_metrics(read_table(spark, tables_dir, "system_metrics"))


def monitoring_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.monitoring_stats(read_table(spark, tables_dir, "system_metrics"), read_table(spark, tables_dir, "alert_history"))


def slow_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.slow_queries(read_table(spark, tables_dir, "query_log"))


def query_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.query_latency_quantiles(read_table(spark, tables_dir, "query_log"))


def record_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-log every stored run and append the rows to a query log."""
    calls = read_table(spark, tables_dir, "query_log").select("id", "query_text", "execution_time", "rows_affected", "timestamp")
    rows = M.record_telemetry(calls)
    out = run_folder(spark, "record_telemetry") + "/query_log"
    rows.write.mode("append").parquet(out)
    return spark.read.parquet(out).select("id", "query_hash", "execution_time", "rows_affected")


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.performance_summary(read_table(spark, tables_dir, "query_log"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error samples and cpu samples among the stored metrics; no archive is
    given, so the archived-bar count is null."""
    return M.run_summary(read_table(spark, tables_dir, "system_metrics"))


RUN_SUMMARY_SQL = """
SELECT CAST(count(*) FILTER (WHERE metric_name LIKE '%error%' AND metric_value > 0) AS BIGINT) AS error_logs,
       CAST(count(*) FILTER (WHERE metric_name LIKE 'cpu%') AS BIGINT) AS matching_metrics,
       CAST(NULL AS BIGINT) AS archived_bars
FROM system_metrics
"""


def record_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record every stored sample as if it were reported now, in the metric table of the run."""
    out = run_folder(spark, "record_metrics") + "/system_metrics"
    append_table(M.record_metrics(read_table(spark, tables_dir, "system_metrics")), out)
    return spark.read.parquet(out)


def trim_deliveries(spark: SparkSession, deliveries: DataFrame, out_dir: str, days: int = 180, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the notification history without deliveries older than ``days``
    and report removed and kept counts and the success rate of the kept ones."""
    counts = trim_tables(spark, {"deliveries": (deliveries, "sent_at", days)}, out_dir, as_of).drop("table_name")
    return with_scalars(counts, M.success_rate(spark.read.parquet(f"{out_dir}/deliveries")))


METRIC_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS position, id, metric_value, metadata, "timestamp"
FROM system_metrics
WHERE metric_name = 'cpu_usage'
  AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

ACTIVE_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, metric_name, threshold, value, created_at
FROM alert_history WHERE status = 'TRIGGERED'
"""

CHECK_ALERTS_SQL = """
WITH latest AS (
  SELECT metric_name, arg_max(metric_value, ("timestamp", id)) AS v, max("timestamp") AS ts
  FROM system_metrics GROUP BY metric_name
)
SELECT r.id AS threshold_id, r.metric_name, r.threshold, l.v AS current_value, l.ts AS "timestamp"
FROM alert_thresholds r JOIN latest l ON l.metric_name = r.metric_name
WHERE CASE r.comparison WHEN '>' THEN l.v > r.threshold WHEN '<' THEN l.v < r.threshold
                        WHEN '>=' THEN l.v >= r.threshold WHEN '<=' THEN l.v <= r.threshold ELSE false END
"""

RECORD_ALERTS_SQL = f"""
WITH b AS ({CHECK_ALERTS_SQL})
SELECT id, metric_name, threshold, value, status, created_at, resolved_at, notification_sent FROM alert_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM alert_history) + row_number() OVER (ORDER BY threshold_id),
       metric_name, threshold, current_value, 'TRIGGERED', TIMESTAMPTZ '2025-01-01 00:00:00+00',
       CAST(NULL AS TIMESTAMPTZ), false
FROM b
"""

_MESSAGE = """
  chr(10) || 'Alert: ' || a.metric_name || chr(10) || 'Value: ' || CAST(a.value AS VARCHAR) || chr(10)
  || 'Threshold: ' || CAST(a.threshold AS VARCHAR) || chr(10) || 'Triggered at: '
  || strftime(a.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
  || CASE WHEN strftime(a.created_at AT TIME ZONE 'UTC', '%f') = '000000' THEN ''
          ELSE '.' || strftime(a.created_at AT TIME ZONE 'UTC', '%f') END
  || chr(10)
"""

FORMAT_ALERT_MESSAGES_SQL = f"SELECT a.id AS alert_id, {_MESSAGE} AS message FROM alert_history a"

ROUTE_NOTIFICATIONS_SQL = f"""
SELECT a.id AS alert_id, s.id AS setting_id, s.notification_type, s.config, {_MESSAGE} AS message
FROM alert_history a JOIN notification_settings s ON s.metric_name = a.metric_name
WHERE a.status = 'TRIGGERED' AND a.notification_sent = false AND s.is_active = true
"""

RECORD_DELIVERIES_SQL = """
SELECT a.id AS alert_id, s.notification_type,
       CASE WHEN (a.id + s.id) % 2 = 0 THEN 'SENT' ELSE 'FAILED' END AS status,
       CASE WHEN (a.id + s.id) % 2 = 0 THEN NULL ELSE 'delivery failed' END AS error_message,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS sent_at
FROM alert_history a JOIN notification_settings s ON s.metric_name = a.metric_name
WHERE a.status = 'TRIGGERED' AND a.notification_sent = false AND s.is_active = true
"""

RESOLVE_ALERTS_SQL = """
SELECT id,
       CASE WHEN id % 3 = 0 THEN 'RESOLVED' ELSE status END AS status,
       CASE WHEN id % 3 = 0 THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE resolved_at END AS resolved_at,
       notification_sent
FROM alert_history
"""

QUERY_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_queries, avg(execution_time) AS avg_time, max(execution_time) AS max_time,
       min(execution_time) AS min_time, CAST(sum(rows_affected) AS BIGINT) AS total_rows
FROM query_log
"""

AGGREGATE_METRICS_SQL = """
SELECT strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00') AS period,
       avg(metric_value) AS value, CAST(count(*) AS BIGINT) AS count
FROM system_metrics WHERE metric_name = 'cpu_usage' GROUP BY 1
"""

MONITORING_STATS_SQL = """
SELECT CAST((SELECT count(*) FROM system_metrics) AS BIGINT) AS metrics_count,
       CAST((SELECT count(*) FROM alert_history) AS BIGINT) AS alerts_count,
       CAST((SELECT count(*) FROM alert_history WHERE status = 'TRIGGERED') AS BIGINT) AS active_alerts
"""

SLOW_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_time DESC, query_text, query_hash) AS INTEGER) AS rank, *
FROM (
  SELECT query_hash, query_text, avg(execution_time) AS avg_time, CAST(count(*) AS BIGINT) AS executions,
         max("timestamp") AS last_seen
  FROM query_log WHERE execution_time > 1.0 GROUP BY query_hash, query_text
)
ORDER BY rank LIMIT 10
"""

RECORD_TELEMETRY_SQL = "SELECT id, sha256(query_text) AS query_hash, execution_time, rows_affected FROM query_log"

RECORD_METRICS_SQL = """
SELECT id, metric_name, metric_value, CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata END AS metadata,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS "timestamp"
FROM system_metrics
"""
