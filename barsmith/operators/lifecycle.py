"""Data lifecycle: retention, archiving, audited deletes, validated appends,
storage statistics and snapshots.

Row removal is a filter that writes the kept rows as a new table version.
Row counts before and after need no column of a Parquet table. Snapshot checksums are order-free
sums of per-row hashes, computed in one scan per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ts_lit, violation_list
from barsmith.operators.tables import next_ids
from barsmith.schemas import DEFAULT_AS_OF, TABLE_GROUPS
from barsmith.session import parse_date, parse_time

c = F.col


def cutoff(days: int, as_of=DEFAULT_AS_OF) -> dt.datetime:
    return parse_time(as_of) - dt.timedelta(days=days)


def apply_retention(df: DataFrame, days_to_keep: int = 90, as_of=DEFAULT_AS_OF, time_col: str = "timestamp") -> DataFrame:
    """Rows not older than ``as_of - days_to_keep``, and those without a time. The filter reaches the scan."""
    return df.where((c(time_col) >= ts_lit(cutoff(days_to_keep, as_of))) | c(time_col).isNull())


def archive_split(bars: DataFrame, archive_date="2024-07-01") -> tuple[DataFrame, DataFrame]:
    """(to archive, to keep live): bars whose UTC date is before
    ``archive_date``, and the rest."""
    start = ts_lit(parse_date(archive_date))
    return bars.where(c("timestamp") < start), bars.where((c("timestamp") >= start) | c("timestamp").isNull())


def audit_rows(removed: DataFrame, table_name: str, fields: list[str], as_of=DEFAULT_AS_OF,
               id_col: str = "id") -> DataFrame:
    """One DELETE audit row per removed row, the named fields as JSON."""
    return removed.select(
        c(id_col).alias("record_id"),
        F.lit(table_name).alias("table_name"),
        F.lit("DELETE").alias("action"),
        F.to_json(F.struct(*fields)).alias("changed_fields"),
        ts_lit(as_of).alias("timestamp"),
    )


def bar_row_checks() -> list[tuple[str, Column]]:
    """Constraints a bar row must meet to be stored, as (name, failed)."""
    required = ["symbol", "timestamp", "data_type", "open", "high", "low", "close", "volume"]
    missing = F.lit(False)
    for col in required:
        missing = missing | c(col).isNull()
    return [
        ("not_null", missing),
        ("high_low", c("high") < c("low")),
        ("open_range", (c("open") < c("low")) | (c("open") > c("high"))),
        ("close_range", (c("close") < c("low")) | (c("close") > c("high"))),
        ("volume", c("volume") < 0),
    ]


def batch_violations(batch: DataFrame) -> int:
    """Number of batch rows breaking a bar constraint (one aggregate)."""
    bad = F.size(violation_list(bar_row_checks())) > 0
    return batch.agg(F.count_if(bad).alias("n")).first()["n"]


def conform_bars(table: DataFrame, batch: DataFrame, as_of=DEFAULT_AS_OF, source: str = "POLYGON") -> DataFrame:
    """Batch rows in the table's schema: defaults filled (source, created_at
    = as_of, updated_at null) and new ids above the stored ones."""
    filled = batch
    if "source" not in batch.columns:
        filled = filled.withColumn("source", F.lit(source))
    filled = filled.withColumn("created_at", ts_lit(as_of)).withColumn("updated_at", F.lit(None).cast("timestamp"))
    numbered = next_ids(table, filled, ["symbol", "timestamp", "data_type"])
    return numbered.select(*[c(x).cast(table.schema[x].dataType).alias(x) for x in table.columns])


def append_batch(table: DataFrame, batch: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, int]:
    """All or nothing: the table with the batch appended, or unchanged when
    any batch row breaks a constraint or the batch is empty. Returns the
    new table and the count appended."""
    if batch_violations(batch) > 0:
        return table, 0
    rows = conform_bars(table, batch, as_of)
    n = rows.count()
    if n == 0:
        return table, 0
    return table.unionByName(rows), n


def file_sizes(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows and stored bytes per group of files, from Parquet's hidden
    ``_metadata`` column: one aggregate per file, then per group."""
    keys = keys or []
    per_file = df.select(*keys, c("_metadata.file_path").alias("_file"), c("_metadata.file_size").alias("_size")).groupBy(
        *keys, "_file"
    ).agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    return per_file.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.sum("_size").cast("bigint").alias("size_bytes")
    )


def table_statistics(tables: Mapping[str, DataFrame], groups=TABLE_GROUPS) -> DataFrame:
    """Rows and megabytes per table, subtotals per group and a grand total
    (``rollup``); group and table are null on the total rows."""
    group_of = {t: g for g, names in groups.items() for t in names}
    parts = []
    for name, df in tables.items():
        parts.append(file_sizes(df).select(
            F.lit(group_of.get(name, "Other")).alias("table_group"), F.lit(name).alias("table_name"), "*"
        ))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    return stats.rollup("table_group", "table_name").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.round(F.sum("size_bytes") / (1024 * 1024), 3).alias("size_mb"),
    )


def partition_profile(stored_bars: DataFrame, partition_col: str = "bar_date") -> DataFrame:
    """Rows and stored bytes per partition of a date-partitioned bar table."""
    return file_sizes(stored_bars, [partition_col])


def row_checksums(df: DataFrame) -> list[Column]:
    """Columns of an order-free checksum of a table's rows: the count and
    sums of two independent 64-bit row hashes. Equal multisets of rows give
    equal checksums."""
    # The hash skips nulls, so their places are hashed as well.
    cols = [x for name in df.columns for x in (c(name), c(name).isNull())]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("row_count"), F.sum(h1).cast("string").alias("checksum"),
            F.sum(h2).cast("string").alias("checksum2")]


def manifest_row(name: str, df: DataFrame) -> DataFrame:
    """The manifest entry of one table: column names and types, row count
    and checksums."""
    return df.agg(*row_checksums(df)).select(
        F.lit(name).alias("table_name"), F.lit(df.schema.simpleString()).alias("schema_json"),
        "row_count", F.coalesce("checksum", F.lit("0")).alias("checksum"),
        F.coalesce("checksum2", F.lit("0")).alias("checksum2"),
    )


def verify_against(manifest: DataFrame, name: str, df: DataFrame) -> DataFrame:
    """One row: whether ``df`` matches the manifest entry of ``name`` in
    schema, row count and both checksums."""
    got = manifest_row(name, df)
    want = manifest.where(c("table_name") == name).select(
        "table_name", *[c(x).alias(f"want_{x}") for x in ("schema_json", "row_count", "checksum", "checksum2")]
    )
    same = F.lit(True)
    for x in ("schema_json", "row_count", "checksum", "checksum2"):
        same = same & F.coalesce(c(x) == c(f"want_{x}"), F.lit(False))
    return got.join(want, "table_name", "left").select("table_name", "row_count", same.alias("verified"))
