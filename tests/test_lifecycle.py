import pytest
from pyspark.sql import functions as F

from barsmith.operators import lifecycle as L
from barsmith.plans import lifecycle as P
from barsmith.sources.tables import read_table
from compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (P.apply_retention, P.APPLY_RETENTION_SQL),
    (P.monitoring_retention, P.MONITORING_RETENTION_SQL),
    (P.archive_bars, P.ARCHIVE_BARS_SQL),
    (P.audit_deletes, P.AUDIT_DELETES_SQL),
    (P.snapshot_restore, P.SNAPSHOT_RESTORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lifecycle_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lifecycle_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, allow_empty=True)


def test_retention_reports_removed_rows_and_rerun_removes_nothing(spark, sf01):
    kept = P.apply_retention(spark, sf01)
    total = read_table(spark, sf01, "market_data").count()
    assert kept.rows_removed + kept.count() == total
    again = L.apply_retention(kept, 90)
    assert again.count() == kept.count()


def test_archive_rerun_adds_nothing(spark, sf001, tmp_dir):
    bars = read_table(spark, sf001, "market_data")
    first = P.archive_into(spark, bars, tmp_dir)
    archived = first.where("location = 'archive'").count()
    live = first.where("location = 'live'")
    second = P.archive_into(spark, bars, tmp_dir)
    assert second.where("location = 'archive'").count() == archived
    assert second.where("location = 'archive'").select("id").distinct().count() == archived
    assert archived + live.count() == bars.count()


def test_partition_profile_counts_and_sizes(spark, sf01):
    got = P.partition_profile(spark, sf01)
    rows = spark_rows(got.select("bar_date", "row_count"))
    assert rows == duck_rows(duck(sf01), P.PARTITION_ROWS_SQL)
    assert got.where("size_bytes <= 0").count() == 0


def test_table_statistics_roll_up(spark, sf01):
    stats = P.table_statistics(spark, sf01)
    total = stats.where("table_group IS NULL").first()
    tables = stats.where("table_name IS NOT NULL")
    assert total.row_count == tables.agg(F.sum("row_count")).first()[0]
    con = duck(sf01)
    for row in tables.collect():
        assert row.row_count == con.execute(f"SELECT count(*) FROM {row.table_name}").fetchone()[0]
    groups = stats.where("table_name IS NULL AND table_group IS NOT NULL").collect()
    assert sum(g.row_count for g in groups) == total.row_count


def test_snapshot_detects_a_changed_value(spark, sf001, tmp_dir):
    users = read_table(spark, sf001, "users")
    P.write_snapshot(spark, {"users": users}, tmp_dir)
    changed = users.withColumn("status", F.when(F.col("id") == users.agg(F.min("id")).first()[0], "x").otherwise(F.col("status")))
    manifest = spark.read.parquet(f"{tmp_dir}/_manifest")
    assert L.verify_against(manifest, "users", users).first().verified
    assert not L.verify_against(manifest, "users", changed).first().verified


def test_checksum_tells_in_which_column_a_null_is(spark):
    left, right = (spark.createDataFrame([r], "a int, b int") for r in ((5, None), (None, 5)))
    assert L.manifest_row("t", left).first() != L.manifest_row("t", right).first()


def test_append_batch_all_or_nothing(spark, sf001):
    table = read_table(spark, sf001, "market_data")
    good = table.where("high >= low AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0")
    batch = good.limit(5).drop("id", "source", "created_at", "updated_at")
    grown, n = L.append_batch(table, batch)
    assert n == 5 and grown.count() == table.count() + 5
    assert grown.select("id").distinct().count() == grown.count()
    bad = batch.unionByName(table.where("volume < 0").limit(1).drop("id", "source", "created_at", "updated_at"))
    same, n = L.append_batch(table, bad)
    assert n == 0 and same.count() == table.count()
    empty, n = L.append_batch(table, batch.limit(0))
    assert n == 0


def test_retention_and_archive_filters_reach_the_scan(spark, sf001):
    bars = read_table(spark, sf001, "market_data")
    for kept in (L.apply_retention(bars), *L.archive_split(bars)):
        plan = kept._jdf.queryExecution().executedPlan().toString()
        pushed = plan.split("PushedFilters: [")[1].split("]")[0]
        assert "timestamp" in pushed and "2024" in pushed
