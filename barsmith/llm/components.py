"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, where a
    component is named by its smallest node. ``links`` has columns ``a`` and
    ``b``; nodes without a link do not appear.

    Each round moves every node to its smallest neighbour and keeps the links
    that still join two different nodes, so at least half of the nodes that
    are not yet settled disappear. Rounds are written to the shared checkpoint
    folder.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    left = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    found, round_number = None, 0
    while found is None or not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"moves{round_number}")
        if found is None:
            found = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            found = found.join(moves, F.col("component") == F.col("a"), "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        found = stored(found, f"found{round_number}")
        moved_a = left.join(moves, "a").select(F.col("to").alias("ta"), "b")
        moved = moved_a.join(moves.withColumnRenamed("a", "b"), "b").select(F.col("ta").alias("a"), F.col("to").alias("b"))
        left = stored(moved.where("a <> b").distinct(), f"links{round_number}")
        round_number += 1
    return found
