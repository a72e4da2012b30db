"""Functions on Arrow batches of a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def share_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers also where it runs
    from a source folder instead of being installed."""
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*filter(None, paths), PACKAGE_ROOT])


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """``df.groupBy(keys).applyInArrow`` with a function of this package."""
    share_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(function, schema)
