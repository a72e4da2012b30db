"""Picking one row of each key."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).
    ``order`` must end in a unique column so the pick is total. Rows are
    reduced before the shuffle, so a key may hold any share of them."""
    others = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + others]).select(*df.columns)


def with_kept_id(df: DataFrame, keys: list[str], order: list[str], id_col: str = "id") -> DataFrame:
    """Adds ``kept_id``: the ``id_col`` of the row of the same key that sorts
    first by ``order``. Rows with a null key part are their own keepers.

    For keys that few rows share: the rows of one key are ordered in one task."""
    incomplete = reduce(or_, [F.col(k).isNull() for k in keys])
    same_key = Window.partitionBy(*keys, F.when(incomplete, F.col(id_col))).orderBy(*order)
    return df.withColumn("kept_id", F.first(id_col).over(same_key))
