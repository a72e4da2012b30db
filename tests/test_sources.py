import datetime as dt

from barsmith.sources.tables import append_new, new_by_key


def _bars(spark, rows):
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double")
    return df.selectExpr("*", "to_date(timestamp) AS bar_date")


def test_new_by_key_reads_only_touched_days(spark, tmp_dir):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    path = f"{tmp_dir}/bars"
    append_new(spark, _bars(spark, [("A", day(1), 1.0), ("A", day(2), 2.0), ("B", day(3), 3.0)]), path,
               ["symbol", "timestamp"], ["bar_date"])
    batch = _bars(spark, [("A", day(2), 9.0), ("A", day(2, 1), 4.0), ("B", day(4), 5.0), ("B", day(4), 5.0)])
    new = new_by_key(spark, batch, path, ["symbol", "timestamp"], ["bar_date"])
    assert sorted((r.symbol, r.timestamp.day, r.timestamp.hour) for r in new.collect()) == [
        ("A", 2, 1), ("B", 4, 0), ("B", 4, 0)]
    plan = new._jdf.queryExecution().executedPlan().toString()
    pruned = [line.split("PartitionFilters:")[1].split("PushedFilters")[0]
              for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert pruned
    for filters in pruned:
        assert "2024-01-02" in filters and "2024-01-04" in filters
        assert "2024-01-01" not in filters and "2024-01-03" not in filters


def test_append_new_twice_adds_nothing(spark, tmp_dir):
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    path = f"{tmp_dir}/bars"
    batch = _bars(spark, [("A", day, 1.0), ("B", day, 2.0)])
    append_new(spark, batch, path, ["symbol", "timestamp"], ["bar_date"])
    append_new(spark, batch, path, ["symbol", "timestamp"], ["bar_date"])
    assert spark.read.parquet(path).count() == 2


def test_broadcast_only_below_the_row_bound(spark):
    from barsmith.functions.joins import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).selectExpr("id % 100 AS k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = facts.join(broadcast_if_small(small, 50), "k")._jdf.queryExecution().executedPlan().toString()
        plain = facts.join(broadcast_if_small(big, 50), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain
