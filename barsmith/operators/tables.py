"""Generic table operations: equality selects, existence, ordered history,
pages, updates, deletes and upserts.

Plain Parquet has no UPDATE or DELETE, so changes return the new contents
as a DataFrame; callers write it to a new location. Counts are gathered
with ``observe`` during the write instead of a separate pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barsmith.functions.columns import equals_all, ts_lit
from barsmith.functions.ranking import top_positions, with_position
from barsmith.functions.joins import with_scalars
from barsmith.schemas import DEFAULT_AS_OF

c = F.col


def select_where(df: DataFrame, equalities: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows where every named column equals its value exactly."""
    return df.where(equals_all(equalities))


def row_exists(df: DataFrame, equalities: Mapping[str, Any] | None = None) -> DataFrame:
    """One row: whether any row matches. Stops at the first match."""
    return df.where(equals_all(equalities)).select(F.lit(1).alias("_one")).limit(1).agg(
        (F.count(F.lit(1)) > 0).alias("found")
    )


def select_one(df: DataFrame, equalities: Mapping[str, Any] | None = None, order: list[str] | None = None) -> DataFrame:
    """Any one matching row, or nothing. With ``order`` the pick is the first
    in that order (a per-partition top-1), else whichever comes first."""
    matched = df.where(equals_all(equalities))
    return matched.orderBy(*order).limit(1) if order else matched.limit(1)


def newest_first(df: DataFrame, time_col: str = "timestamp", id_col: str = "id") -> DataFrame:
    """Numbers rows from the newest; equal times go to the larger id first."""
    return with_position(df, [c(time_col).desc(), c(id_col).desc()])


def history_lookup(df: DataFrame, equalities: Mapping[str, Any] | None = None,
                   time_col: str = "timestamp") -> DataFrame:
    return newest_first(df.where(equals_all(equalities)), time_col)


def paginate(df: DataFrame, order: list[str], limit: int = 50, offset: int = 0) -> DataFrame:
    """Rows at sorted positions offset + 1 .. offset + limit, numbered. A limit
    of 0 means no limit, and then the offset is ignored."""
    cols = [c(x).asc() for x in order]
    if limit == 0:
        return with_position(df, cols)
    return top_positions(df, cols, limit, offset)


def update_where(df: DataFrame, match: Mapping[str, Any], values: Mapping[str, Any],
                 as_of=DEFAULT_AS_OF, updated_col: str = "updated_at",
                 observation: Observation | None = None) -> DataFrame:
    """Every row, with ``values`` set on matching rows. The match sees the old
    values; ``updated_col`` moves to ``as_of`` only where a value changes.
    ``observation`` (if given) receives ``rows_changed``."""
    hit = F.coalesce(equals_all(match), F.lit(False))
    changed = F.lit(False)
    for name, value in values.items():
        changed = changed | ~c(name).eqNullSafe(F.lit(value))
    changed = hit & changed
    out = df.withColumn("_changed", changed)
    if observation is not None:
        out = out.observe(observation, F.count_if(c("_changed")).alias("rows_changed"))
    new_cols = {name: F.when(c("_changed"), F.lit(value).cast(df.schema[name].dataType)).otherwise(c(name))
                for name, value in values.items()}
    if updated_col in df.columns:
        new_cols[updated_col] = F.when(c("_changed"), ts_lit(as_of)).otherwise(c(updated_col))
    return out.withColumns(new_cols).drop("_changed")


def delete_where(df: DataFrame, match: Mapping[str, Any],
                 observation: Observation | None = None) -> DataFrame:
    """Rows that do not match; an unknown (null) match keeps the row. An empty
    match is refused. ``observation`` receives ``rows_removed``."""
    if not match:
        raise ValueError("delete_where needs a non-empty match")
    hit = F.coalesce(equals_all(match), F.lit(False))
    out = df.withColumn("_hit", hit)
    if observation is not None:
        out = out.observe(observation, F.count_if(c("_hit")).alias("rows_removed"))
    return out.where(~c("_hit")).drop("_hit")


def next_ids(existing: DataFrame, new_rows: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Give new rows ids above every existing id, in ``order``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    numbered = with_position(new_rows, [c(x).asc() for x in order], name="_n")
    return with_scalars(numbered, top).withColumn(id_col, (c("_max") + c("_n")).cast("bigint")).drop("_max", "_n")


def upsert(table: DataFrame, changes: DataFrame, keys: list[str], update_cols: list[str],
           insert_defaults: Mapping[str, Column], id_col: str = "id") -> DataFrame:
    """Insert or update by key. A key present in both takes ``update_cols``
    from the change and keeps every other column; a new key is inserted with
    a fresh id and ``insert_defaults`` for columns the change lacks. Keys
    without a change are unchanged. Changes must be one row per key."""
    ch = changes.select(*keys, *[c(x).alias(f"_new_{x}") for x in update_cols]).withColumn("_has_change", F.lit(True))
    merged = table.withColumn("_has_row", F.lit(True)).join(ch, keys, "full_outer")
    present = merged.where(c("_has_row").isNotNull()).select(
        *[
            (F.when(c("_has_change").isNotNull(), c(f"_new_{x}")).otherwise(c(x)) if x in update_cols else c(x)).alias(x)
            for x in table.columns
        ]
    )
    inserts = merged.where(c("_has_row").isNull()).select(
        *keys,
        *[c(f"_new_{x}").alias(x) for x in update_cols],
    )
    for name, expr in insert_defaults.items():
        inserts = inserts.withColumn(name, expr)
    inserts = next_ids(table, inserts, keys, id_col)
    inserts = inserts.select(*[
        (c(x) if x in inserts.columns else F.lit(None)).cast(table.schema[x].dataType).alias(x) for x in table.columns
    ])
    return present.unionByName(inserts)
