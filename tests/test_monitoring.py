import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import monitoring as M
from barsmith.plans import monitoring as P
from compare import assert_same, duck

CASES = [
    (P.metric_history, P.METRIC_HISTORY_SQL),
    (P.active_alerts, P.ACTIVE_ALERTS_SQL),
    (P.check_alerts, P.CHECK_ALERTS_SQL),
    (P.record_alerts, P.RECORD_ALERTS_SQL),
    (P.format_alert_messages, P.FORMAT_ALERT_MESSAGES_SQL),
    (P.route_notifications, P.ROUTE_NOTIFICATIONS_SQL),
    (P.record_deliveries, P.RECORD_DELIVERIES_SQL),
    (P.resolve_alerts, P.RESOLVE_ALERTS_SQL),
    (P.query_stats, P.QUERY_STATS_SQL),
    (P.aggregate_metrics, P.AGGREGATE_METRICS_SQL),
    (P.monitoring_stats, P.MONITORING_STATS_SQL),
    (P.slow_queries, P.SLOW_QUERIES_SQL),
    (P.record_telemetry, P.RECORD_TELEMETRY_SQL),
    (P.record_metrics, P.RECORD_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_match_sql(spark, sf01, job, sql):
    # No rule is breached by the latest samples at this scale.
    assert_same(job(spark, sf01), duck(sf01), sql, allow_empty=job is P.check_alerts)


def test_check_alerts_with_breaches(spark):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(P.check_alerts(spark, sf), duck(sf), P.CHECK_ALERTS_SQL)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, allow_empty=True)


def test_threshold_truth_table(spark):
    from barsmith.functions.columns import threshold_breached

    rows = [(10.0, 5.0, ">"), (5.0, 10.0, ">"), (5.0, 10.0, "<"), (10.0, 10.0, "<="), (10.0, 10.0, ">="),
            (10.0, 10.0, "="), (1.0, 2.0, "!="), (None, 1.0, ">")]
    df = spark.createDataFrame(rows, "v double, t double, op string")
    got = [r[0] for r in df.select(threshold_breached(F.col("v"), F.col("t"), F.col("op"))).collect()]
    assert got == [True, False, True, True, True, False, False, False]


def test_latest_sample_decides(spark):
    def ts(h):
        return dt.datetime(2024, 5, 1, h, tzinfo=dt.timezone.utc)
    metrics = spark.createDataFrame(
        [(1, "cpu_usage", 95.0, ts(1)), (2, "cpu_usage", 85.0, ts(2)), (3, "cpu_usage", 90.0, ts(3))],
        "id long, metric_name string, metric_value double, timestamp timestamp")
    rules = spark.createDataFrame([(1, "cpu_usage", 90.0, ">")], "id long, metric_name string, threshold double, comparison string")
    assert M.check_alerts(metrics, rules).count() == 0
    assert M.check_alerts(metrics.where("id = 1"), rules).count() == 1


def test_double_text_forms(spark):
    from barsmith.functions.columns import double_text

    values = [95.0, 0.05, 1000000000.0, 1e-05, 123.456, -2.5e7, 1e22, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["95.0", "0.05", "1000000000.0", "0.00001", "123.456", "-25000000.0", "10000000000000000000000.0", "0.0"]


def test_quantiles_within_rank_bound(spark, sf01):
    got = {r.query_hash: r for r in P.query_latency_quantiles(spark, sf01).collect()}
    con = duck(sf01)
    runs = {}
    for h, t in con.execute("SELECT query_hash, execution_time FROM query_log").fetchall():
        runs.setdefault(h, []).append(t)
    assert set(got) == set(runs)
    for h, ts in runs.items():
        ts.sort()
        n = len(ts)
        assert got[h].runs == n
        for q, v in ((0.5, got[h].p50), (0.99, got[h].p99)):
            lo = sum(1 for x in ts if x < v)
            hi = sum(1 for x in ts if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_performance_summary_shape(spark, sf01):
    row = P.performance_summary(spark, sf01).first()
    assert row.healthy in (True, False)
    assert row.storage_bytes > 0 and len(row.slowest) <= 5


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_run_summary_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(P.run_summary(spark, tables), duck(tables), P.RUN_SUMMARY_SQL)


def test_deliveries_are_trimmed_and_rated(spark, tmp_dir):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 1)
    rows = [("SENT", old)] * 3 + [("SENT", new), ("SENT", None), ("FAILED", new)]
    deliveries = spark.createDataFrame(rows, "status string, sent_at timestamp")
    assert [tuple(map(str, r)) for r in P.trim_deliveries(spark, deliveries, tmp_dir + "/a").collect()] == [("3", "3", "66.67")]
    assert [tuple(r) for r in P.trim_deliveries(spark, deliveries.limit(0), tmp_dir + "/b").collect()] == [(0, 0, None)]
