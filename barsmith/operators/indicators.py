"""Technical indicators of stored bar series, and a backtest of trading by them.

A series of any length is cut into blocks of 512 bars, each computed on its
own. A block repeats the 50 bars before it, which is as far as moving averages
and relative strength look back. Exponential means look back to the start, but
a block changes them by a linear step (shrink the old mean, add the block's
own part), so the steps are composed first and each block gets the mean it
starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.lag import running_total
from barsmith.operators.bars import stored_bars
from barsmith.schemas import BAR_KEY

c = F.col

SERIES = ["symbol", "data_type"]
BLOCK, LOOK_BACK = 512, 50
AVERAGES, STRENGTH, EXPONENTIAL = (14, 20, 50), 14, (12, 26)


def _kept(bars: int) -> float:
    """The share of an exponential mean over ``bars`` that the next bar leaves."""
    return 1 - 2 / (bars + 1)


def _part(bars: int) -> Column:
    """What a close adds to the mean. The first close of a series is its first mean."""
    weight = F.when((c("block") == 0) & (c("place") == 0), 1.0).otherwise(2 / (bars + 1))
    return weight * c("close").cast("double")


def _starts(rows: DataFrame) -> DataFrame:
    """The exponential means at the end of the block before, for every block but the first."""
    ends = rows.groupBy(*SERIES, "block").agg(
        *[F.sum(_part(n) * F.pow(F.lit(_kept(n)), BLOCK - 1 - c("place"))).alias(f"end_{n}") for n in EXPONENTIAL])
    earlier = Window.partitionBy(*SERIES).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def composed(bars: int) -> Column:
        step = _kept(bars) ** BLOCK
        return F.aggregate(F.collect_list(f"end_{bars}").over(earlier), F.lit(0.0), lambda mean, end: mean * step + end)
    return ends.select(*SERIES, "block", *[composed(n).alias(f"start_{n}") for n in EXPONENTIAL]).where("block > 0")


def _in_blocks(stored: DataFrame) -> DataFrame:
    """Stored bars with their ``block`` and their ``place`` in it, from 0."""
    one = stored.select(*BAR_KEY, "close", F.lit(1).alias("one"))
    numbered = running_total(one, SERIES, F.trunc("timestamp", "month"), ["timestamp"], "one", "number")
    return numbered.select(*BAR_KEY, "close", F.floor((c("number") - 1) / BLOCK).alias("block"), ((c("number") - 1) % BLOCK).alias("place"))


def _with_look_back(rows: DataFrame, bars: int) -> DataFrame:
    """Blocks that begin with the last ``bars`` of the block before, at places below 0."""
    own = F.struct("block", "place")
    repeated = F.struct((c("block") + 1).alias("block"), (c("place") - BLOCK).alias("place"))
    copies = F.explode(F.when(c("place") >= BLOCK - bars, F.array(own, repeated)).otherwise(F.array(own))).alias("at")
    return rows.select(*BAR_KEY, "close", copies).select(*BAR_KEY, "close", "at.*")


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages, relative strength and exponential means for every
    stored bar of each symbol and data type. Periods count bars; a value that
    needs more bars than there are is null."""
    rows = _in_blocks(stored_bars(bars.select("id", *BAR_KEY, "close", "created_at")))
    blocks = _with_look_back(rows, LOOK_BACK).select(
        "*", *[F.when(c("place") >= 0, _part(n) * F.pow(F.lit(_kept(n)), -c("place"))).alias(f"part_{n}") for n in EXPONENTIAL])
    # The mean a block starts from stands before its rows, as if it were a bar just before the first.
    starts = _starts(rows).select(*SERIES, "block", F.lit(-BLOCK).cast("bigint").alias("place"),
                                  *[(c(f"start_{n}") * _kept(n)).alias(f"part_{n}") for n in EXPONENTIAL])

    along = Window.partitionBy(*SERIES, "block").orderBy("place")
    change = c("close") - F.lag("close").over(along)
    changes = blocks.unionByName(starts, allowMissingColumns=True).withColumn("change", change)
    number, recent = c("block") * BLOCK + c("place") + 1, along.rowsBetween(1 - STRENGTH, 0)
    averages = [F.when(number >= n, F.sum("close").over(along.rowsBetween(1 - n, 0)).cast("double") / n).alias(f"ma_{n}") for n in AVERAGES]
    rises, moved = (F.sum(x).over(recent).cast("double") for x in (F.greatest("change", F.lit(0)), F.abs("change")))
    strength = F.when((number > STRENGTH) & (moved > 0), 100 * rises / moved).alias(f"rsi_{STRENGTH}")
    means = [(F.sum(f"part_{n}").over(along.rowsBetween(Window.unboundedPreceding, 0)) * F.pow(F.lit(_kept(n)), c("place"))).alias(f"ema_{n}")
             for n in EXPONENTIAL]
    return changes.select(*SERIES, "timestamp", "place", *averages, strength, *means).where("place >= 0").drop("place")


def analysis_rows(indicators: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Indicators as rows of the technical analysis table: one per bar and
    indicator that has a value, MACD being the short minus the long exponential mean."""
    short, long = EXPONENTIAL
    values = {**{f"MA_{n}": c(f"ma_{n}") for n in AVERAGES}, f"RSI_{STRENGTH}": c(f"rsi_{STRENGTH}"), "MACD": c(f"ema_{short}") - c(f"ema_{long}")}
    found = F.explode(F.array(*[F.struct(F.lit(name).alias("indicator_type"), value.alias("value")) for name, value in values.items()])).alias("v")
    return indicators.select(*SERIES, "timestamp", F.lit(timeframe).alias("timeframe"), found).select(
        *SERIES, "timestamp", "timeframe", "v.*").where(c("value").isNotNull())


def backtest_moving_average(bars: DataFrame, periods: tuple[int, ...] = AVERAGES) -> DataFrame:
    """What holding a series only while its close is above its moving average
    would have brought, against holding it throughout; no costs.

    One row per symbol, data type and period. Bars without a positive close are
    left out. A step leads from one bar to the next and is held if the earlier
    close is above the mean of the last ``period`` closes, its own included. Each
    block gives its growth, its extremes and its own greatest fall; a fall that
    began in an earlier block follows from these when blocks are put together.
    """
    stored = stored_bars(bars.select("id", *BAR_KEY, "close", "created_at")).where("close > 0")
    # One bar more than the longest mean tells whether the step before a block was held.
    rows = _with_look_back(_in_blocks(stored), max(periods) + 1)
    along = Window.partitionBy(*SERIES, "block").orderBy("place")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    previous, own = F.lag("close").over(along), c("place") >= 0

    def held(n: int) -> Column:
        known = along.rowsBetween(-n, -1)
        return (F.count("close").over(known) == n) & (previous * n > F.sum("close").over(known))

    steps = rows.select("*", (c("close").cast("double") / previous.cast("double")).alias("change"), *[held(n).alias(f"held_{n}") for n in periods])
    grown = steps.select("*", *[F.product(F.when(own & c(f"held_{n}"), c("change")).otherwise(1.0)).over(so_far).alias(f"growth_{n}") for n in periods],
                         *[(c(f"held_{n}") & ~F.lag(f"held_{n}", 1, False).over(along)).alias(f"entry_{n}") for n in periods])
    peaks = grown.select("*", *[F.max(f"growth_{n}").over(so_far).alias(f"peak_{n}") for n in periods]).where(own)

    def summary(n: int) -> Column:
        growth, peak = c(f"growth_{n}"), F.greatest(c(f"peak_{n}"), F.lit(1.0))
        return F.struct(F.lit(n).alias("period"), F.max_by(growth, "place").alias("growth"), F.max(peak).alias("peak"), F.min(growth).alias("low"),
                        F.max(1 - growth / peak).alias("fall"), F.count_if(c(f"entry_{n}")).alias("entries"))
    blocks = peaks.groupBy(*SERIES, "block").agg(
        F.min_by("close", "place").cast("double").alias("first"), F.max_by("close", "place").cast("double").alias("last"),
        F.array(*[summary(n) for n in periods]).alias("periods"))
    series = blocks.select(*SERIES, "block", "first", "last", F.inline("periods")).groupBy(*SERIES, "period").agg(
        F.sort_array(F.collect_list(F.struct("block", "growth", "peak", "low", "fall"))).alias("blocks"), F.sum("entries").alias("entries"),
        (F.max_by("last", "block") / F.min_by("first", "block")).alias("hold_growth"))

    def joined(state: Column, block: Column) -> Column:
        growth, peak = state["growth"], state["peak"]
        return F.struct((growth * block["growth"]).alias("growth"), F.greatest(peak, growth * block["peak"]).alias("peak"),
                        F.greatest(state["fall"], block["fall"], 1 - growth * block["low"] / peak).alias("fall"))
    start = F.struct(F.lit(1.0).alias("growth"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))
    return series.withColumn("result", F.aggregate("blocks", start, joined)).select(
        *SERIES, "period", "result.growth", c("result.fall").alias("max_drawdown"), "entries", "hold_growth")
