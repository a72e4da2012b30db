"""Closed and open positions: matched round trips and what open positions could lose."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.lag import running_max_before, running_total
from barsmith.operators.trading import fills
from barsmith.session import parse_date

c = F.col
UNITS = "decimal(28,4)"
UNITS_PER_PART = 100_000
SCENARIOS, TAIL = 252, 13


def match_round_trips(trades: DataFrame) -> DataFrame:
    """Each strategy's buys matched with its sells of the same symbol, first in, first out.

    The units bought and the units sold are numbered in the order of their
    fills, so every fill covers a range of numbers, and ranges of both sides that
    overlap are matched. Of two such ranges the later start lies within the
    other one. So each fill looks up only the last fill of the other side that
    starts before it, one slice of numbers at a time, and no pairs are tried.
    Short positions count; units without a counterpart give no row.
    """
    position = ["strategy_id", "symbol"]
    executed = fills(trades).where(c("side").isin("BUY", "SELL")).select(
        *position, "side", "executed_at", "id", c("filled_price").alias("price"), c("filled_quantity").cast(UNITS).alias("units"))
    numbered = running_total(executed, [*position, "side"], F.trunc("executed_at", "month"), ["executed_at", "id"], "units", "end")
    ranges = numbered.select(*position, "side", F.struct(
        (c("end") - c("units")).cast(UNITS).alias("start"), c("end").cast(UNITS).alias("end"), "executed_at", "id", "price").alias("fill"))

    bought = c("side") == "BUY"
    offers = ranges.select(*position, "side", c("fill.start").alias("start"), F.lit(1).alias("turn"), c("fill").alias("other"))
    # Of two fills that start at the same number only the buy finds the sell, so the pair comes once.
    searches = ranges.select(*position, F.when(bought, "SELL").otherwise("BUY").alias("side"), c("fill.start").alias("start"),
                             F.when(bought, 2).otherwise(0).alias("turn"), "fill")
    found = running_max_before(offers.unionByName(searches, allowMissingColumns=True), [*position, "side"],
                               F.floor(c("start") / UNITS_PER_PART), ["start", "turn"], "other", "match").where("turn <> 1")

    quantity = F.least("fill.end", "match.end") - c("fill.start")
    gain = F.when(c("side") == "SELL", c("match.price") - c("fill.price")).otherwise(c("fill.price") - c("match.price"))
    first = F.struct("fill.executed_at", "fill.id") < F.struct("match.executed_at", "match.id")
    pairs = found.where(c("match.end") > c("fill.start")).select(
        F.when(first, c("fill.id")).otherwise(c("match.id")).alias("open_trade_id"),
        F.when(first, c("match.id")).otherwise(c("fill.id")).alias("close_trade_id"),
        "strategy_id", "symbol", quantity.cast("decimal(10,4)").alias("quantity"), gain.alias("gain"))
    return pairs.withColumn("profit", (c("quantity") * c("gain")).cast("decimal(38,8)")).drop("gain").withColumn(
        "trade_outcome", (c("profit") > 0).cast("int"))


def _weekday_number(day: Column) -> Column:
    """Weekdays (Monday to Friday) from a fixed Monday to ``day``. Saturdays and Sundays have the number of the next Monday."""
    days = F.date_diff(day, F.lit(dt.date(1970, 1, 5)))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))).cast("int")


def portfolio_value_at_risk(trades: DataFrame, bars: DataFrame, end_date="2024-12-31") -> DataFrame:
    """What each user's open positions could lose in one day, at the 95% level:
    the 13th largest loss if the moves of the latest 252 weekdays came again.

    A price holds until the next bar, so a symbol moves only on weekdays with new
    bars (those of a weekend count on Monday). Each symbol is reduced to its price
    and its at most 252 moves before it meets the positions. A position without
    any price has no value and no loss.
    """
    end = F.lit(parse_date(end_date))
    sign = F.when(c("side") == "BUY", 1).otherwise(-1)
    held = fills(trades).where(c("side").isin("BUY", "SELL") & (F.to_date("executed_at") <= end)).groupBy("user_id", "symbol").agg(
        F.sum((sign * c("filled_quantity")).cast("decimal(11,4)")).cast("decimal(20,4)").alias("held")).where("held <> 0")

    # Weekday 0 holds the last price before the first scenario.
    weekday = _weekday_number(F.to_date("timestamp")) - (_weekday_number(F.date_add(end, 1)) - 1 - SCENARIOS)
    newest_first = F.struct((-F.unix_micros("timestamp")).alias("age"), "data_type", "created_at", "id", "close")
    closes = bars.where(F.to_date("timestamp") <= end).select(
        F.upper(F.trim("symbol")).alias("symbol"), F.greatest(weekday, F.lit(0)).alias("weekday"), newest_first.alias("bar")).groupBy(
        "symbol", "weekday").agg(F.min("bar").getField("close").alias("close"))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("weekday")).cast("double")
    moves = closes.withColumn("move", F.when((previous != 0) & (c("weekday") <= SCENARIOS), c("close").cast("double") / previous - 1))
    symbols = moves.groupBy("symbol").agg(
        F.max_by("close", "weekday").alias("price"),
        F.collect_list(F.when(c("move") != 0, F.struct("weekday", "move"))).alias("moves"))

    worth = (c("held") * c("price")).cast("decimal(32,8)")
    # A user has at most one row a symbol, so all of them fit in one task, and losses are added up where they are.
    valued = held.join(symbols, "symbol", "left").select("user_id", worth.alias("worth"), "moves").repartition("user_id")
    first = F.coalesce("place", F.lit(0)) == 0  # counts a position's worth once, whatever its number of moves
    daily = valued.select("user_id", "worth", F.posexplode_outer("moves").alias("place", "day")).groupBy("user_id", "day.weekday").agg(
        F.sum(-c("worth").cast("double") * c("day.move")).alias("loss"), F.sum(F.when(first, F.abs("worth"))).alias("exposure"))
    # Weekdays without a move lose nothing, so only real losses can be above 0.
    losses = F.sort_array(F.collect_list(F.when(c("loss") > 0, c("loss"))), asc=False)
    return daily.groupBy("user_id").agg(
        F.coalesce(F.sum("exposure"), F.lit(0)).cast("decimal(38,8)").alias("exposure"),
        F.coalesce(F.get(losses, F.lit(TAIL - 1)), F.lit(0.0)).alias("value_at_risk"))
