"""Lifecycle jobs: each writes the new table versions below a fresh run
folder and returns what it stored, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import lifecycle as L
from barsmith.schemas import DEFAULT_AS_OF, MARKET_TABLES, MONITORING_RETENTION, TABLE_GROUPS
from barsmith.session import run_folder
from barsmith.sources.tables import append_new, read_table, write_table


def apply_retention(spark: SparkSession, tables_dir: str, days_to_keep: int = 90, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drop bars older than 90 days; the returned frame carries
    ``rows_removed``."""
    bars = read_table(spark, tables_dir, "market_data")
    out = run_folder(spark, "apply_retention") + "/market_data"
    L.apply_retention(bars, days_to_keep, as_of).write.parquet(out)
    result = spark.read.parquet(out).select("id", "timestamp")
    result.rows_removed = bars.count() - result.count()
    return result


def trim_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str, int]], out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each table without the rows older than its retention period and
    report removed and kept counts. ``tables`` gives each name its stored
    table, time column and days to keep."""
    report = []
    for name, (df, time_col, days) in tables.items():
        L.apply_retention(df, days, as_of, time_col).write.parquet(f"{out_dir}/{name}")
        kept = spark.read.parquet(f"{out_dir}/{name}").count()
        report.append((name, df.count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, removed_count bigint, kept_count bigint")


def monitoring_retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trim the monitoring tables, each to its own retention period."""
    tables = {name: (read_table(spark, tables_dir, name), *policy) for name, policy in MONITORING_RETENTION.items()}
    return trim_tables(spark, tables, run_folder(spark, "monitoring_retention"), as_of)


def archive_bars(spark: SparkSession, tables_dir: str, archive_date="2024-07-01") -> DataFrame:
    return archive_into(spark, read_table(spark, tables_dir, "market_data"), run_folder(spark, "archive_bars"), archive_date)


def archive_into(spark: SparkSession, bars: DataFrame, out_dir: str, archive_date="2024-07-01") -> DataFrame:
    """Append old bars to ``out_dir/archive`` (ids not archived yet), then
    write the live table without them. Returns id and location of every
    stored bar."""
    old, live = L.archive_split(bars, archive_date)
    append_new(spark, old, f"{out_dir}/archive", ["id"])
    version = run_folder(spark, "archive_bars_live")
    live.write.parquet(version)
    archived = spark.read.parquet(f"{out_dir}/archive").select("id", F.lit("archive").alias("location"))
    stays = spark.read.parquet(version).select("id", F.lit("live").alias("location"))
    return archived.unionByName(stays)


def audit_deletes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delete suspended users, auditing each removal with its username."""
    users = read_table(spark, tables_dir, "users")
    gone = F.coalesce(F.col("status") == "suspended", F.lit(False))
    out = run_folder(spark, "audit_deletes")
    L.audit_rows(users.where(gone), "users", ["username"], as_of).write.parquet(f"{out}/audit_log")
    users.where(~gone).write.parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/audit_log")


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [t for names in TABLE_GROUPS.values() for t in names]
    return L.table_statistics({n: read_table(spark, tables_dir, n) for n in names})


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bar table by UTC date, then profile its partitions."""
    out = run_folder(spark, "partition_profile") + "/market_data"
    bars = read_table(spark, tables_dir, "market_data").withColumn("bar_date", F.to_date("timestamp"))
    write_table(bars, out, ["bar_date"])
    return L.partition_profile(spark.read.parquet(out))


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], snapshot_dir: str) -> DataFrame:
    """Write every table under ``snapshot_dir/<name>`` and the manifest under
    ``snapshot_dir/_manifest``; returns the manifest."""
    for name, df in tables.items():
        df.write.parquet(f"{snapshot_dir}/{name}")
    manifest = None
    for name, df in tables.items():
        row = L.manifest_row(name, df)
        manifest = row if manifest is None else manifest.unionByName(row)
    manifest.coalesce(1).write.parquet(f"{snapshot_dir}/_manifest")
    return spark.read.parquet(f"{snapshot_dir}/_manifest")


def verify_snapshot_tables(spark: SparkSession, snapshot_dir: str, names: list[str],
                           manifest_dir: str | None = None) -> DataFrame:
    """Check stored snapshot tables against a manifest (by default the
    snapshot's own)."""
    manifest = spark.read.parquet(f"{manifest_dir or snapshot_dir}/_manifest")
    parts = [L.verify_against(manifest, n, spark.read.parquet(f"{snapshot_dir}/{n}")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every table to a snapshot, restore it and compare."""
    tables = {n: read_table(spark, tables_dir, n) for n in MARKET_TABLES}
    snap = run_folder(spark, "snapshot")
    write_snapshot(spark, tables, snap)
    checked = verify_snapshot_tables(spark, snap, list(tables))
    return checked.select("table_name", "row_count", F.col("verified").alias("restored_equal"))


MONITORING_RETENTION_SQL = """
SELECT 'query_log' AS table_name,
       CAST(count(*) FILTER (WHERE NOT coalesce("timestamp" >= TIMESTAMPTZ '2024-12-02 00:00:00+00', false)) AS BIGINT) AS removed_count,
       CAST(count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-12-02 00:00:00+00') AS BIGINT) AS kept_count
FROM query_log
UNION ALL
SELECT 'system_metrics',
       CAST(count(*) FILTER (WHERE NOT coalesce("timestamp" >= TIMESTAMPTZ '2024-10-03 00:00:00+00', false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-10-03 00:00:00+00') AS BIGINT)
FROM system_metrics
UNION ALL
SELECT 'alert_history',
       CAST(count(*) FILTER (WHERE NOT coalesce(created_at >= TIMESTAMPTZ '2024-07-05 00:00:00+00', false)) AS BIGINT),
       CAST(count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-07-05 00:00:00+00') AS BIGINT)
FROM alert_history
"""

APPLY_RETENTION_SQL = """
SELECT id, "timestamp" FROM market_data WHERE "timestamp" >= TIMESTAMPTZ '2024-10-03 00:00:00+00'
"""

ARCHIVE_BARS_SQL = """
SELECT id, CASE WHEN CAST("timestamp" AS DATE) < DATE '2024-07-01' THEN 'archive' ELSE 'live' END AS location
FROM market_data
"""

AUDIT_DELETES_SQL = """
SELECT id AS record_id, 'users' AS table_name, 'DELETE' AS action,
       json_object('username', username)::VARCHAR AS changed_fields,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS "timestamp"
FROM users WHERE status = 'suspended'
"""

PARTITION_ROWS_SQL = """
SELECT CAST("timestamp" AS DATE) AS bar_date, CAST(count(*) AS BIGINT) AS row_count FROM market_data GROUP BY 1
"""

SNAPSHOT_RESTORE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS restored_equal FROM {n}"
    for n in MARKET_TABLES
)
