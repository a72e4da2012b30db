"""Values carried along a key's order (the previous value, the largest value
before a row, a running sum) without gathering a key in one task.

A window over the key alone sends all rows of a key to one task. Here a key is
cut into parts that follow from the rows themselves, such as the month of a
timestamp, so the same row is always in the same part. What a part hands on
(its last value, its maximum) is aggregated first, one row per key and part,
carried over the parts, and put in front of the next part's rows. The window
over one part then needs nothing from the others.

``part`` must never decrease along ``order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

c = F.col


def _scan(df: DataFrame, keys: list[str], part: Column, order: list[str], value: str, name: str,
          handed_on: Column, carried, within) -> DataFrame:
    """``df`` with ``name``, computed by ``within`` over the rows of one part
    behind one row that holds ``carried`` of what the earlier parts hand on."""
    parts = df.withColumns({"_part": part, "_row": F.lit(True)})
    ends = parts.groupBy(*keys, "_part").agg(handed_on.alias("_end"))
    starts = ends.select(*keys, "_part", carried("_end", Window.partitionBy(*keys).orderBy("_part")).alias(value),
                         F.lit(False).alias("_row"))
    along = Window.partitionBy(*keys, "_part").orderBy("_row", *order)
    rows = parts.unionByName(starts, allowMissingColumns=True)
    return rows.withColumn(name, within(value, along)).where("_row").select(*df.columns, name)


def lag_within(df: DataFrame, keys: list[str], part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the ``value`` of the previous row of the same ``keys``
    in ``order`` (null for the first row). ``order`` must make rows of a key
    unique so the result is deterministic; ``value`` is neither a key nor in ``order``."""
    def previous(column: str, along) -> Column:
        return F.lag(column).over(along)
    return _scan(df, keys, part, order, value, name, F.max(F.struct(*order, value)).getField(value), previous, previous)


def running_max_before(df: DataFrame, keys: list[str], part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` among earlier rows of the same
    ``keys`` in ``order`` (null when there is none)."""
    def largest(column: str, along) -> Column:
        return F.max(column).over(along.rowsBetween(Window.unboundedPreceding, -1))
    return _scan(df, keys, part, order, value, name, F.max(value), largest, largest)


def running_total(df: DataFrame, keys: list[str], part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over a row and all earlier rows of
    the same ``keys`` in ``order``, which must make rows of a key unique."""
    def before(column: str, along) -> Column:
        return F.sum(column).over(along.rowsBetween(Window.unboundedPreceding, -1))

    def through(column: str, along) -> Column:
        return F.sum(column).over(along.rowsBetween(Window.unboundedPreceding, 0))
    return _scan(df, keys, part, order, value, name, F.sum(value), before, through)
