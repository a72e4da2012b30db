"""Platform telemetry: metric history, alert rules, alert lifecycle,
notification routing and query-log statistics.

Alert rules and channels are small fixed tables; metric samples and query
runs are the large side. Latest-sample lookups aggregate per metric with
``max_by`` (partial aggregation, so a metric holding a third of all samples
is reduced map-side) rather than ranking every sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import double_text, threshold_breached, timestamp_text, ts_lit
from barsmith.functions.ranking import top_positions, with_position
from barsmith.functions.joins import broadcast_if_small, with_scalars
from barsmith.operators.tables import newest_first
from barsmith.schemas import DEFAULT_AS_OF
from barsmith.session import parse_time
from barsmith.sources.vendor import is_object

c = F.col


def metric_history(metrics: DataFrame, metric_name: str = "cpu_usage", hours: int = 24, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Samples of one metric from the last ``hours`` hours, newest first."""
    end = parse_time(as_of)
    recent = metrics.where(
        (c("metric_name") == metric_name)
        & (c("timestamp") >= ts_lit(end - dt.timedelta(hours=hours)))
        & (c("timestamp") <= ts_lit(end))
    ).select("id", "metric_value", "metadata", "timestamp")
    return newest_first(recent)


def active_alerts(alerts: DataFrame) -> DataFrame:
    """Open alerts, newest first."""
    open_ = alerts.where(c("status") == "TRIGGERED").select("id", "metric_name", "threshold", "value", "created_at")
    return newest_first(open_, time_col="created_at")


def latest_samples(metrics: DataFrame) -> DataFrame:
    """The newest sample per metric name: greatest timestamp, then larger id."""
    return metrics.groupBy("metric_name").agg(
        F.max_by(F.struct("metric_value", "timestamp", "id"), F.struct("timestamp", "id")).alias("_l")
    ).select("metric_name", c("_l.metric_value").alias("metric_value"), c("_l.timestamp").alias("timestamp"))


def check_alerts(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each rule compared with its metric's latest sample; one row per breach.
    Rules without samples are skipped; only >, <, >= and <= can breach."""
    rules = broadcast_if_small(thresholds.select(c("id").alias("threshold_id"), "metric_name", "threshold", "comparison"))
    watched = metrics.join(rules.select("metric_name").distinct(), "metric_name", "left_semi")
    latest = latest_samples(watched)
    return (
        rules.join(latest, "metric_name", "inner")
        .where(threshold_breached(c("metric_value"), c("threshold"), c("comparison")))
        .select("threshold_id", "metric_name", "threshold", c("metric_value").alias("current_value"), "timestamp")
    )


def new_alert_rows(history: DataFrame, breaches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alert-history rows for breaches: triggered, unsent, stamped ``as_of``,
    with ids above every existing id."""
    top = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = with_position(breaches, [c("threshold_id").asc()], name="_n")
    return with_scalars(numbered, top).select(
        (c("_max") + c("_n")).cast("bigint").alias("id"),
        "metric_name", "threshold", c("current_value").alias("value"),
        F.lit("TRIGGERED").alias("status"), ts_lit(as_of).alias("created_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"), F.lit(False).alias("notification_sent"),
    )


def alert_message(metric_name: Column, value: Column, threshold: Column, created_at: Column) -> Column:
    """The four-line notification text, with a leading and trailing newline."""
    return F.concat(
        F.lit("\nAlert: "), metric_name,
        F.lit("\nValue: "), double_text(value),
        F.lit("\nThreshold: "), double_text(threshold),
        F.lit("\nTriggered at: "), timestamp_text(created_at),
        F.lit("\n"),
    )


def format_alert_messages(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        c("id").alias("alert_id"), alert_message(c("metric_name"), c("value"), c("threshold"), c("created_at")).alias("message")
    )


def route_notifications(alerts: DataFrame, settings: DataFrame) -> DataFrame:
    """Each open, unsent alert paired with every active channel of its
    metric, with the message text. The outbox of the delivery step."""
    pending = alerts.where((c("status") == "TRIGGERED") & (c("notification_sent") == F.lit(False)))
    channels = broadcast_if_small(
        settings.where(c("is_active") == F.lit(True)).select(c("id").alias("setting_id"), "metric_name", "notification_type", "config")
    )
    return pending.join(channels, "metric_name", "inner").select(
        c("id").alias("alert_id"), "setting_id", "notification_type", "config",
        alert_message(c("metric_name"), c("value"), c("threshold"), c("created_at")).alias("message"),
    )


def delivery_history(outbox: DataFrame, results: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notification-history rows: one per outbox row, with the delivery
    outcome (``results``: alert_id, setting_id, status, error_message)."""
    return outbox.join(results, ["alert_id", "setting_id"], "left").select(
        "alert_id", "notification_type",
        F.coalesce(c("status"), F.lit("FAILED")).alias("status"),
        F.when(F.coalesce(c("status"), F.lit("FAILED")) == "SENT", F.lit(None).cast("string"))
        .otherwise(F.coalesce(c("error_message"), F.lit("no delivery result"))).alias("error_message"),
        ts_lit(as_of).alias("sent_at"),
    )


def mark_sent(alerts: DataFrame) -> DataFrame:
    """Every triggered, unsent alert becomes sent, whatever the outcome of
    its deliveries and even when it had no channel."""
    pending = (c("status") == "TRIGGERED") & (c("notification_sent") == F.lit(False))
    return alerts.withColumn("notification_sent", F.when(pending, F.lit(True)).otherwise(c("notification_sent")))


def resolve_alerts(alerts: DataFrame, alert_ids: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requested alerts become resolved at ``as_of``, whatever their status."""
    req = alert_ids.select(c("id")).where(c("id").isNotNull()).distinct().withColumn("_req", F.lit(True))
    joined = alerts.join(req, "id", "left")
    hit = c("_req").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.lit("RESOLVED")).otherwise(c("status")).alias("status") if x == "status"
            else F.when(hit, ts_lit(as_of)).otherwise(c("resolved_at")).alias("resolved_at") if x == "resolved_at"
            else c(x)
            for x in alerts.columns
        ]
    )


def query_stats(log: DataFrame, start=None, end=None) -> DataFrame:
    """Count, mean, max and min run time and total rows over an optional
    inclusive time range; no rows gives 0 and nulls."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c("timestamp") >= ts_lit(start))
    if end is not None:
        cond = cond & (c("timestamp") <= ts_lit(end))
    return log.where(cond).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_queries"),
        F.avg("execution_time").alias("avg_time"),
        F.max("execution_time").alias("max_time"),
        F.min("execution_time").alias("min_time"),
        F.sum("rows_affected").cast("bigint").alias("total_rows"),
    )


PERIOD_PATTERNS = {"1 HOUR": "yyyy-MM-dd HH:00:00", "1 DAY": "yyyy-MM-dd", "1 MONTH": "yyyy-MM-01"}
MINUTE_PATTERN = "yyyy-MM-dd HH:mm:00"

AGGREGATES = {
    "AVG": F.avg,
    "SUM": F.sum,
    "MIN": F.min,
    "MAX": F.max,
    "COUNT": F.count,
    "STD": F.stddev_pop,
    "STDDEV": F.stddev_pop,
    "VARIANCE": F.var_pop,
}


def aggregate_metrics(metrics: DataFrame, metric_name: str = "cpu_usage", interval: str = "1 HOUR",
                      func: str = "AVG") -> DataFrame:
    """One metric aggregated per hour, day, month or (any other interval)
    minute, newest period first. ``func`` comes from a fixed allow-list."""
    key = func.strip().upper()
    if key not in AGGREGATES:
        raise ValueError(f"unsupported aggregate {func!r}; use one of {sorted(AGGREGATES)}")
    pattern = PERIOD_PATTERNS.get(interval.strip().upper(), MINUTE_PATTERN)
    return (
        metrics.where(c("metric_name") == metric_name)
        .groupBy(F.date_format("timestamp", pattern).alias("period"))
        .agg(AGGREGATES[key]("metric_value").cast("double").alias("value"), F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy(c("period").desc())
    )


def monitoring_stats(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    m = metrics.agg(F.count(F.lit(1)).cast("bigint").alias("metrics_count"))
    a = alerts.agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts_count"),
        F.count_if(c("status") == "TRIGGERED").cast("bigint").alias("active_alerts"),
    )
    return with_scalars(m, a)


def slow_queries(log: DataFrame, threshold: float = 1.0, limit: int = 10) -> DataFrame:
    """Among runs slower than ``threshold``, the statements with the greatest
    mean run time; ties by text, then hash."""
    groups = (
        log.where(c("execution_time") > F.lit(threshold))
        .groupBy("query_hash", "query_text")
        .agg(F.avg("execution_time").alias("avg_time"), F.count(F.lit(1)).cast("bigint").alias("executions"),
             F.max("timestamp").alias("last_seen"))
    )
    ranked = top_positions(groups, [c("avg_time").desc(), c("query_text").asc(), c("query_hash").asc()], limit, name="rank")
    return ranked.select(c("rank").cast("int").alias("rank"), "query_hash", "query_text", "avg_time", "executions", "last_seen")


def query_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile run time per statement hash.
    The sketch's rank error is about 1/accuracy of the runs."""
    return log.groupBy("query_hash").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.percentile_approx("execution_time", 0.5, accuracy).alias("p50"),
        F.percentile_approx("execution_time", 0.99, accuracy).alias("p99"),
    )


def record_telemetry(calls: DataFrame) -> DataFrame:
    """Query-log rows with the SHA-256 (lower-case hex) of the exact text."""
    return calls.select(
        "id", F.sha2(c("query_text"), 256).alias("query_hash"), "query_text", "execution_time", "rows_affected",
        *[x for x in ("timestamp",) if x in calls.columns],
    )


def record_metrics(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Metric-table rows for reported samples (id, metric_name, metric_value,
    metadata), stamped with the time of recording. Metadata stays as given if it is a JSON object, else it is null."""
    described = is_object(F.try_parse_json("metadata"))
    return calls.select("id", "metric_name", c("metric_value").cast("double").alias("metric_value"),
                        F.when(described, c("metadata")).alias("metadata"), ts_lit(as_of).alias("timestamp"))


def success_rate(deliveries: DataFrame) -> DataFrame:
    """The percentage of notification deliveries that were sent, exact and
    rounded half up to 2 places; null without deliveries."""
    counts = deliveries.agg(F.count_if(c("status") == "SENT").alias("sent"), F.count(F.lit(1)).alias("n"))
    return counts.select(F.when(c("n") > 0, F.expr("try_divide((20000 * sent + n) div nullif(2 * n, 0), 100BD)")).cast("decimal(5,2)").alias("success_rate"))


def performance_summary(log: DataFrame, storage_bytes: Column | None = None, as_of=DEFAULT_AS_OF,
                        slow_seconds: float = 1.0, max_slow: int = 10, max_bytes: int = 100 * 1024 ** 3) -> DataFrame:
    """One-row health report: slow runs in the last hour and storage size,
    with 24-hour query statistics and the five slowest statements."""
    end = parse_time(as_of)
    hour = (c("timestamp") >= ts_lit(end - dt.timedelta(hours=1))) & (c("timestamp") <= ts_lit(end))
    slow = log.agg(F.count_if(hour & (c("execution_time") > slow_seconds)).cast("bigint").alias("slow_last_hour"))
    day = query_stats(log, end - dt.timedelta(hours=24), end)
    top = slow_queries(log, slow_seconds, 5).agg(
        F.sort_array(F.collect_list(F.struct("rank", "query_text", "avg_time", "executions"))).alias("slowest")
    )
    size = log.select(c("_metadata.file_path").alias("p"), c("_metadata.file_size").alias("s")).distinct().agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("storage_bytes")
    ) if storage_bytes is None else log.sparkSession.range(1).select(storage_bytes.cast("bigint").alias("storage_bytes"))
    out = with_scalars(with_scalars(with_scalars(slow, size), day), top)
    healthy = (c("slow_last_hour") < max_slow) & (c("storage_bytes") < max_bytes)
    return out.select(healthy.alias("healthy"), "*")


def run_summary(metrics: DataFrame, pattern: str = "cpu%", error_pattern: str = "%error%",
                archive: DataFrame | None = None) -> DataFrame:
    """One row of counts after a run: error samples (error metrics with a
    non-zero value), samples whose metric name matches ``pattern`` and bars
    in the archive (null when no archive is given)."""
    counts = metrics.agg(
        F.count_if(c("metric_name").like(error_pattern) & (c("metric_value") > 0)).cast("bigint").alias("error_logs"),
        F.count_if(c("metric_name").like(pattern)).cast("bigint").alias("matching_metrics"),
    )
    if archive is None:
        return counts.withColumn("archived_bars", F.lit(None).cast("bigint"))
    return with_scalars(counts, archive.agg(F.count(F.lit(1)).cast("bigint").alias("archived_bars")))
