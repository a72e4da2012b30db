"""Positions in a global sort order without funnelling rows into one task.

A window with no partition clause would move every row to a single task.
Instead the frame is range-partitioned by the sort order (a distributed
sort), its partitions are counted (one small row per partition reaches the
driver), and each row's position is its partition's offset plus its index
inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Adds a bigint column numbering rows ``start, start + 1, ...`` in the
    given total order. The sorted frame is checkpointed to the cluster's
    checkpoint folder, so both passes see the same partitioning."""
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect()
    offsets, running = [], start
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    # One row per partition: a bounded side, safe to broadcast.
    table = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    joined = tagged.join(F.broadcast(table), "_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(name)
    return joined.select(pos, *df.columns)


def top_positions(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
                  name: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the sorted frame, numbered.

    A sort followed by a limit plans as a per-partition top-k, so only
    ``offset + limit`` rows per partition are kept before the final merge.
    """
    page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    from pyspark.sql import Window

    w = Window.orderBy(*order)  # over at most ``limit`` rows
    return page.select((F.row_number().over(w) + offset).cast("bigint").alias(name), *df.columns)
