"""Values carried over the parts of a series against plain windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.lag import lag_within, running_max_before


def _series(spark, rows):
    """Two keys hold most rows; times, values and the order of rows are shuffled, and some values are null."""
    ids = spark.range(rows)
    key = F.when(F.col("id") % 10 < 6, "HOT").when(F.col("id") % 10 < 9, "WARM").when(F.col("id") % 1000 > 9, F.concat(F.lit("K"), F.col("id") % 97))
    value = F.when(F.xxhash64("id") % 50 != 0, F.xxhash64("id") % 1_000_003)
    return ids.select(key.alias("k"), (F.col("id") * 7_919 % rows).alias("t"), F.col("id").alias("tie"), value.alias("v"),
                      F.lit("extra").alias("_note"), F.col("id").cast("string").alias("more")).repartition(16)


def _count_differences(got, want, name):
    """Rows whose new column differs from the plain window's, and rows missing on either side."""
    both = got.select("tie", F.col(name).alias("a"), F.lit(1).alias("x")).join(
        want.select("tie", F.col(name).alias("b"), F.lit(1).alias("y")), "tie", "full")
    return both.where("x IS NULL OR y IS NULL OR NOT a <=> b").count()


def test_scans_match_plain_windows_on_over_a_million_rows(spark):
    df = _series(spark, 1_200_000)
    part, order = F.floor(F.col("t") / 10_000), Window.partitionBy("k").orderBy("t", "tie")
    got = lag_within(df, ["k"], part, ["t", "tie"], "v", "before")
    assert got.columns == [*df.columns, "before"] and got.count() == 1_200_000
    assert _count_differences(got, df.withColumn("before", F.lag("v").over(order)), "before") == 0
    got = running_max_before(df, ["k"], part, ["t", "tie"], "v", "top")
    assert _count_differences(got, df.withColumn("top", F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1))), "top") == 0


def test_a_long_series_is_spread_over_many_tasks(spark):
    df = _series(spark, 20_000)
    got = lag_within(df, ["k"], F.floor(F.col("t") / 500), ["t", "tie"], "v", "before")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = got.where("k = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) >= 4 and max(r["count"] for r in sizes) < 9_000
