"""Statistics over stored daily bars: de-duplication, look-back windows,
market statistics, VWAP, volatility, Sharpe ratio, returns and latest bars.

Every statistic is one grouped plan over all symbols. Time filters are
applied before de-duplication: all copies of a natural key share its
timestamp, so filtering first is exact and lets the predicate reach the
Parquet scan. Windows partition by symbol only over a look-back window,
which bounds a symbol's rows by the calendar; returns over all history take
the previous close from a lag over months instead, and the latest bar per symbol is a
row-number filter that Spark thins map-side.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import equals_all, ts_lit
from barsmith.functions.lag import lag_within
from barsmith.schemas import BAR_KEY, DEFAULT_AS_OF, MONEY
from barsmith.session import parse_time

c = F.col

TRADING_DAYS = 252
RISK_FREE_RATE = 0.02


def stored_bars(bars: DataFrame) -> DataFrame:
    """One row per natural key (symbol, timestamp, data_type): the copy with
    the earliest ``created_at``, then the smallest ``id``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*BAR_KEY).orderBy(F.col("created_at").asc(), F.col("id").asc())
    return bars.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def lookback_bounds(days: int, as_of) -> tuple[dt.datetime, dt.datetime]:
    """From midnight of ``as_of``'s date minus ``days`` days, up to ``as_of``."""
    end = parse_time(as_of)
    start = dt.datetime(end.year, end.month, end.day, tzinfo=end.tzinfo) - dt.timedelta(days=days)
    return start, end


def in_range(col: str, start, end) -> Column:
    """Inclusive time range; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= ts_lit(end))
    return cond


def window_bars(bars: DataFrame, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored bars inside the look-back window."""
    start, end = lookback_bounds(days, as_of)
    return stored_bars(bars.where(in_range("timestamp", start, end)))


def market_stats(bars: DataFrame, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per symbol: mean close, lowest low, highest high, total volume and the
    population deviation of close over the look-back window."""
    return (
        window_bars(bars.select("id", *BAR_KEY, "low", "high", "close", "volume", "created_at"), days, as_of)
        .groupBy("symbol")
        .agg(
            F.avg("close").cast("double").alias("avg_price"),
            F.min("low").alias("period_low"),
            F.max("high").alias("period_high"),
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.stddev_pop(F.col("close").cast("double")).alias("price_volatility"),
        )
    )


def _per_listed_symbol(symbols: DataFrame, stats: DataFrame, value: str, zero) -> DataFrame:
    """Left-join a per-symbol statistic onto the listed symbols, 0 where the
    symbol has none. The symbol list is one row per instrument, far smaller
    than the bars, so Spark may broadcast it."""
    return (
        symbols.select("symbol")
        .join(stats, "symbol", "left")
        .select("symbol", F.coalesce(F.col(value), zero).alias(value))
    )


def vwap(bars: DataFrame, symbols: DataFrame, start=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
         end=dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
         price_col: str = "close") -> DataFrame:
    """sum(price * volume) / sum(volume) per listed symbol over an inclusive
    range, exact in decimal and rounded half-up once to 4 places; 0 when the
    symbol has no bars or the volume sums to 0.

    The numerator is narrowed to decimal(28,4) so the quotient keeps 14
    fractional digits before the single rounding.
    """
    sel = bars.select("id", *BAR_KEY, price_col, "volume", "created_at")
    stored = stored_bars(sel.where(in_range("timestamp", start, end)))
    sums = stored.groupBy("symbol").agg(
        F.sum(F.col(price_col) * F.col("volume")).cast("decimal(28,4)").alias("_pv"),
        F.sum("volume").alias("_v"),
    )
    stats = sums.select(
        "symbol",
        F.round(F.try_divide(F.col("_pv"), F.col("_v").cast("decimal(20,0)")), 4).cast(MONEY).alias("vwap"),
    )
    return _per_listed_symbol(symbols, stats, "vwap", F.lit(0).cast(MONEY))


def volatility(bars: DataFrame, symbols: DataFrame, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Population deviation of close prices (not returns, not annualised) per
    listed symbol over the look-back window, rounded to 4 places; 0 without
    bars."""
    stats = (
        window_bars(bars.select("id", *BAR_KEY, "close", "created_at"), days, as_of)
        .groupBy("symbol")
        .agg(F.round(F.stddev_pop(F.col("close").cast("double")), 4).cast(MONEY).alias("volatility"))
    )
    return _per_listed_symbol(symbols, stats, "volatility", F.lit(0).cast(MONEY))


def with_returns(bars: DataFrame, bounded: bool = False) -> DataFrame:
    """Adds ``daily_return`` = close / previous close - 1 (double) within each
    symbol, bars ordered by timestamp then data_type; null for the first bar
    and where the previous close is 0.

    Over a symbol's whole history the previous close comes from a lag that
    sorts a month at a time, so a symbol with a long history is spread over
    many tasks rather than sorted whole in one. ``bounded=True`` is for
    inputs already cut to a look-back window, where a symbol has at most a
    few rows per day: a plain window per symbol is then cheaper.
    """
    order = ["timestamp", "data_type"]
    if bounded:
        lagged = bars.withColumn("_prev", F.lag("close").over(Window.partitionBy("symbol").orderBy(*order)))
    else:
        lagged = lag_within(bars, ["symbol"], F.trunc("timestamp", "month"), order, "close", "_prev")
    prev = c("_prev").cast("double")
    ret = F.when(prev == 0, F.lit(None)).otherwise(c("close").cast("double") / prev - 1)
    return lagged.withColumn("daily_return", ret).drop("_prev")


def daily_returns(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Simple return of each stored bar over the previous stored bar of the
    same symbol; the range filter applies first."""
    sel = bars.select("id", *BAR_KEY, "close", "created_at").where(in_range("timestamp", start, end))
    return with_returns(stored_bars(sel)).select(*BAR_KEY, "close", "daily_return")


def sharpe_ratio(bars: DataFrame, symbols: DataFrame, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(mean(r) * 252 - 0.02) / (std_pop(r) * sqrt(252)) per listed symbol over
    the look-back window, rounded to 4 places; 0 when undefined."""
    rets = with_returns(window_bars(bars.select("id", *BAR_KEY, "close", "created_at"), days, as_of), bounded=True)
    agg = rets.groupBy("symbol").agg(
        F.avg("daily_return").alias("_m"),
        F.stddev_pop("daily_return").alias("_s"),
    )
    # Spark may compute the quotient before it looks at a condition, so the division itself must allow a deviation of 0.
    raw = F.try_divide(F.col("_m") * TRADING_DAYS - RISK_FREE_RATE, F.col("_s") * math.sqrt(TRADING_DAYS))
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != float("inf"))
    value = F.when(finite, F.round(raw, 4))
    # Equal returns that differ in their last binary digit give a quotient beyond the column, and count as undefined too.
    stats = agg.select("symbol", value.try_cast(MONEY).alias("sharpe"))
    return _per_listed_symbol(symbols, stats, "sharpe", F.lit(0).cast(MONEY))


def latest_bar(bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored bar with the greatest timestamp per symbol as of a time;
    ties go to the alphabetically first data_type. A null source is
    reported as ``UNKNOWN``."""
    stored = stored_bars(bars.where(F.col("timestamp") <= ts_lit(as_of)))
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc(), F.col("data_type").asc())
    return (
        stored.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            *BAR_KEY, "open", "high", "low", "close", "volume", "vwap", "number_of_trades",
            F.coalesce(F.col("source"), F.lit("UNKNOWN")).alias("source"),
        )
    )


def avg_close_screen(bars: DataFrame, days: int = 30, floor: float = 100, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Symbols whose mean close over the look-back window is above ``floor``."""
    return (
        window_bars(bars.select("id", *BAR_KEY, "close", "created_at"), days, as_of)
        .groupBy("symbol")
        .agg(F.avg("close").alias("_avg"))
        .where(F.col("_avg") > F.lit(floor))
        .select("symbol", F.col("_avg").cast("double").alias("avg_price"))
    )


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Exact number of distinct symbol texts; null is not counted."""
    return bars.agg(F.countDistinct("symbol").cast("bigint").alias("symbol_count"))


def count_where(bars: DataFrame, equalities=None, start=None, end=None) -> DataFrame:
    """Rows matching the equalities and a half-open [start, end) time range."""
    cond = equals_all(equalities)
    if start is not None:
        cond = cond & (F.col("timestamp") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("timestamp") < ts_lit(end))
    return bars.where(cond).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
