"""Bar sets for research: one symbol's bars from storage or the vendor
feed, and backtest datasets that prefer stored bars and fall back to the
vendor's responses, storing what was fetched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import ingest as I
from barsmith.operators import quality as Q
from barsmith.plans.ingest import INGEST_VENDOR_BARS_SQL
from barsmith.session import parse_date, parse_time, run_folder
from barsmith.sources.tables import append_new, read_table

c = F.col

BAR_FIELDS = ["symbol", "timestamp", "data_type", "open", "high", "low", "close", "volume", "vwap"]
BAR_KEY = ["symbol", "timestamp", "data_type"]


def busiest_symbol(bars: DataFrame) -> str | None:
    """The symbol with the most stored bars (ties: the smallest name)."""
    row = bars.groupBy("symbol").count().orderBy(c("count").desc(), c("symbol")).first()
    return row["symbol"] if row else None


def _end_bound(end) -> dt.datetime:
    return parse_time(end)


def load_market_data(spark: SparkSession, tables_dir: str, symbol: str | None = None, start="2024-01-01",
                     end="2024-12-31", source: str = "store", store: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """One symbol's bars with ``start <= timestamp <= end``, oldest first.

    ``source='store'`` reads the stored table (one row per natural key);
    ``source='vendor'`` applies the ingestion rules to the vendor responses
    and, with ``store=True``, appends the new bars to ``out_dir``.
    """
    bars = read_table(spark, tables_dir, "market_data")
    symbol = symbol if symbol is not None else busiest_symbol(bars)
    lo, hi = parse_time(start), _end_bound(end)
    if source == "store":
        picked = B.stored_bars(bars.where((c("symbol") == symbol) & B.in_range("timestamp", lo, hi)))
    elif source == "vendor":
        vendor = read_table(spark, tables_dir, "vendor_responses")
        fetched = I.vendor_bars(vendor, read_table(spark, tables_dir, "symbols"))
        picked = fetched.where((c("symbol") == symbol) & B.in_range("timestamp", lo, hi))
        if store:
            target = out_dir or run_folder(spark, "load_market_data")
            append_new(spark, picked.withColumn("bar_date", F.to_date("timestamp")), f"{target}/bars", BAR_KEY,
                       ["bar_date"])
    else:
        raise ValueError(f"unknown source {source!r}; expected 'store' or 'vendor'")
    return picked.select(*BAR_FIELDS).orderBy("timestamp", "data_type")


def backtest_bars(bars: DataFrame, vendor: DataFrame, symbols: DataFrame, requested: DataFrame,
                  start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Bars of the requested symbols between two UTC dates (inclusive): a
    symbol's stored bars when it has any in range, else its bars from the
    vendor responses. ``origin`` tells which."""
    lo, hi = parse_date(start), parse_date(end)
    in_dates = F.to_date("timestamp").between(F.lit(lo), F.lit(hi))
    wanted = requested.select("symbol").distinct()
    stored = B.stored_bars(bars.where(in_dates).join(wanted, "symbol", "left_semi"))
    covered = stored.select("symbol").distinct()
    fetched = (I.vendor_bars(vendor, symbols).where(in_dates).join(wanted, "symbol", "left_semi")
               .join(covered, "symbol", "left_anti"))
    cols = ["symbol", "timestamp", "data_type", "open", "high", "low", "close", "volume"]
    return stored.select(*cols, F.lit("stored").alias("origin")).unionByName(
        fetched.select(*cols, F.lit("fetched").alias("origin"))
    )


def batch_bars(vendor: DataFrame, symbols: DataFrame, requested: DataFrame, start="2024-01-01",
               end="2024-12-31") -> tuple[DataFrame, DataFrame]:
    """Vendor bars of many symbols between two UTC dates (inclusive), each
    symbol all or nothing: a symbol whose series fails the bar validation
    (ordered prices, non-negative volume, positive vwap; nulls fail) is
    dropped whole, the others come through.

    Returns ``(bars, errors)``: the bars of the symbols that passed, and one
    row per requested symbol that gave none, with ``errors`` naming the
    failed rules or ``no_data``. The verdict is one grouped aggregate and
    the passing symbols a small semi-join side, so no symbol's bars are
    gathered in one place.
    """
    lo, hi = parse_date(start), parse_date(end)
    if hi < lo:
        raise ValueError(f"end {hi} is before start {lo}")
    wanted = requested.select(F.upper(F.trim("symbol")).alias("symbol")).distinct()
    if wanted.where(c("symbol").isNull() | (c("symbol") == "")).limit(1).count():
        raise ValueError("a requested symbol is empty")
    in_dates = F.to_date("timestamp").between(F.lit(lo), F.lit(hi))
    fetched = I.vendor_bars(vendor, symbols).where(in_dates).join(wanted, "symbol", "left_semi")
    verdict = Q.validate_bars(fetched)
    passed = verdict.where(c("valid")).select("symbol")
    failed = verdict.where(~c("valid")).select("symbol", "errors")
    empty = wanted.join(verdict.select("symbol"), "symbol", "left_anti").select(
        "symbol", F.array(F.lit("no_data")).alias("errors"))
    bars = fetched.join(passed, "symbol", "left_semi").select(*BAR_FIELDS)
    return bars, failed.unionByName(empty)


def ingest_bars_batch(spark: SparkSession, tables_dir: str, requested: list[str] | None = None,
                      start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Calendar-2024 vendor bars of every listed symbol (or the given ones),
    symbols failing validation dropped whole."""
    vendor, symbols = read_table(spark, tables_dir, "vendor_responses"), read_table(spark, tables_dir, "symbols")
    wanted = symbols.select("symbol") if requested is None else spark.createDataFrame([(s,) for s in requested], "symbol string")
    return batch_bars(vendor, symbols, wanted, start, end)[0]


def ingest_bars_batch_errors(spark: SparkSession, tables_dir: str, requested: list[str] | None = None,
                             start="2024-01-01", end="2024-12-31") -> DataFrame:
    """The symbols of a calendar-2024 batch request that gave no bars, with
    the failed validation rules or ``no_data``."""
    vendor, symbols = read_table(spark, tables_dir, "vendor_responses"), read_table(spark, tables_dir, "symbols")
    wanted = symbols.select("symbol") if requested is None else spark.createDataFrame([(s,) for s in requested], "symbol string")
    return batch_bars(vendor, symbols, wanted, start, end)[1]


def backtest_dataset(spark: SparkSession, tables_dir: str, requested: list[str] | None = None,
                     start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Backtest bars for every listed symbol (or the given ones); fetched
    bars are appended to the bar table of the run."""
    bars, vendor, symbols = (read_table(spark, tables_dir, n) for n in ("market_data", "vendor_responses", "symbols"))
    wanted = symbols.select("symbol") if requested is None else spark.createDataFrame([(s,) for s in requested], "symbol string")
    out = run_folder(spark, "backtest_dataset")
    data = backtest_bars(bars, vendor, symbols, wanted, start, end)
    data.write.parquet(f"{out}/dataset")
    stored = spark.read.parquet(f"{out}/dataset")
    fetched = stored.where(c("origin") == "fetched").drop("origin").withColumn("bar_date", F.to_date("timestamp"))
    append_new(spark, fetched, f"{out}/bars", BAR_KEY, ["bar_date"])
    return stored


LOAD_MARKET_DATA_SQL = """
WITH s AS (
  SELECT symbol FROM market_data GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
),
stored AS (
  SELECT * FROM market_data
  WHERE symbol = (SELECT symbol FROM s)
    AND "timestamp" BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) = 1
)
SELECT symbol, "timestamp", data_type, open, high, low, close, volume, vwap FROM stored
"""

BACKTEST_DATASET_SQL = f"""
WITH v AS ({INGEST_VENDOR_BARS_SQL}),
stored AS (
  SELECT * FROM market_data
  WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND symbol IN (SELECT symbol FROM symbols)
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) = 1
)
SELECT symbol, "timestamp", data_type, open, high, low, close, volume, 'stored' AS origin FROM stored
UNION ALL
SELECT symbol, "timestamp", data_type, open, high, low, close, volume, 'fetched' FROM v
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND symbol IN (SELECT symbol FROM symbols)
  AND symbol NOT IN (SELECT symbol FROM stored)
"""

# Vendor bars of listed symbols dated in 2024, without the symbols that have
# any bar failing the series rules.
INGEST_BARS_BATCH_SQL = f"""
WITH b AS ({INGEST_VENDOR_BARS_SQL}),
w AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM symbols),
f AS (
  SELECT * FROM b
  WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND symbol IN (SELECT symbol FROM w)
),
bad AS (
  SELECT symbol FROM f GROUP BY symbol
  HAVING NOT bool_and(coalesce(low <= open AND open <= high AND low <= close AND close <= high, false))
      OR NOT bool_and(coalesce(volume >= 0 AND vwap > 0, false))
)
SELECT symbol, "timestamp", data_type, open, high, low, close, volume, vwap
FROM f WHERE symbol NOT IN (SELECT symbol FROM bad)
"""

INGEST_BARS_BATCH_ERRORS_SQL = f"""
WITH b AS ({INGEST_VENDOR_BARS_SQL}),
w AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM symbols),
f AS (
  SELECT * FROM b
  WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND symbol IN (SELECT symbol FROM w)
),
v AS (
  SELECT symbol,
         bool_and(coalesce(low <= open AND open <= high AND low <= close AND close <= high, false)) AS price_ok,
         bool_and(coalesce(volume >= 0 AND vwap > 0, false)) AS positive_ok
  FROM f GROUP BY symbol
)
SELECT symbol, list_filter([CASE WHEN NOT price_ok THEN 'price_consistency' END,
                            CASE WHEN NOT positive_ok THEN 'positive_values' END], lambda x: x IS NOT NULL) AS errors
FROM v WHERE NOT (price_ok AND positive_ok)
UNION ALL
SELECT symbol, ['no_data'] FROM w WHERE symbol NOT IN (SELECT symbol FROM v)
"""
