"""Parquet tables in a folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", **options: str) -> None:
    """Write a table as Parquet; partitioned writes cluster rows by partition
    first so each task writes few files. The ``rebalance`` hint (rather than
    ``repartition``) lets adaptive execution split a partition value that
    holds a large share of the rows over several tasks."""
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    writer = writer_df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    write_table(df, path, partition_by, mode="append")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` over the partitions it has rows in; others stay as they are."""
    write_table(df, path, partition_by, mode="overwrite", partitionOverwriteMode="dynamic")


def read_if_exists(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet
    (no folder, or a folder without data files). ``path`` may be a glob over
    partition folders of the table at ``base_path``."""
    reader = spark.read if base_path is None else spark.read.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def _not_in(df: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``seen``; a null equals a null."""
    seen = seen.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys])
    return df.join(seen, same, "left_anti")


def new_by_key(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not stored at ``path`` yet.

    When the stored table is partitioned by columns that the key determines
    (a bar's date follows from its timestamp), only the stored partitions
    that ``df`` touches are read: their values are collected first (one row
    per distinct partition value, a calendar-bounded list) and become a
    partition filter on the scan, so an append never reads the whole table.
    """
    stored = read_if_exists(spark, path)
    if stored is None:
        return df
    if not partition_by:
        return _not_in(df, stored, keys)
    touched = [tuple(r) for r in df.select(*partition_by).distinct().collect()]
    if not touched:
        return df
    if len(partition_by) == 1:
        prune = F.col(partition_by[0]).isin([t[0] for t in touched if t[0] is not None])
        if (None,) in touched:
            prune = F.coalesce(prune, F.lit(False)) | F.col(partition_by[0]).isNull()
    else:
        prune = F.struct(*partition_by).isin([F.struct(*[F.lit(v) for v in t]) for t in touched])
    return _not_in(df, stored.where(prune), list(dict.fromkeys([*keys, *partition_by])))


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append only rows whose key is not stored yet, so a rerun over the same
    input adds nothing. ``partition_by`` columns must follow from the key."""
    append_table(new_by_key(spark, df, path, keys, partition_by), path, partition_by)
