"""Joins of trades with strategies, users, bars and ticks, positions, and per-user activity.

All joins are equi-joins. Dimension sides (strategies, users, distinct
symbols) are left to the planner: adaptive execution turns a join into a
broadcast when the measured side is small and keeps a sort-merge join
otherwise, splitting skewed partitions of the busiest symbols.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import ts_lit
from barsmith.functions.lag import running_max_before
from barsmith.operators.bars import stored_bars
from barsmith.operators.ticks import valid_ticks
from barsmith.schemas import BAR_KEY, DEFAULT_AS_OF, MONEY
from barsmith.session import parse_date, parse_time

c = F.col
DEFAULT_TRADES_AS_OF = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)


def trades_with_strategy(trades: DataFrame, strategies: DataFrame, symbol: str | None = None,
                         days: int = 7, as_of=DEFAULT_TRADES_AS_OF) -> DataFrame:
    """Trades created in the last ``days`` days with their strategy's name."""
    end = parse_time(as_of)
    cond = (c("created_at") >= ts_lit(end - dt.timedelta(days=days))) & (c("created_at") <= ts_lit(end))
    if symbol is not None:
        cond = cond & (c("symbol") == F.lit(symbol))
    recent = trades.where(cond).select("id", "symbol", "strategy_id", "side", "quantity", "price", "status", "created_at")
    names = strategies.select(c("id").alias("strategy_id"), "strategy_name")
    return recent.join(names, "strategy_id", "inner").select(
        "id", "symbol", "strategy_id", "strategy_name", "side", "quantity", "price", "status", "created_at"
    )


def trades_at_bar(trades: DataFrame, strategies: DataFrame, bars: DataFrame) -> DataFrame:
    """Trades with strategy name and the close of each stored bar stamped
    exactly at the execution time (one row per matching data type)."""
    t = trades.where(c("executed_at").isNotNull()).select(
        c("id").alias("trade_id"), "strategy_id", "symbol", "executed_at"
    )
    names = strategies.select(c("id").alias("strategy_id"), "strategy_name")
    closes = stored_bars(bars.select("id", *BAR_KEY, "close", "created_at")).select(
        "symbol", c("timestamp").alias("executed_at"), "data_type", "close"
    )
    return (
        t.join(names, "strategy_id", "inner")
        .join(closes, ["symbol", "executed_at"], "inner")
        .select("trade_id", "data_type", "symbol", "strategy_name", "executed_at", "close")
    )


def _first_per_symbol(df: DataFrame, order: str, limit: int) -> DataFrame:
    """At most ``limit`` rows per symbol (smallest ``order`` first). The
    row-number filter becomes a partial group limit before the shuffle, so a
    hot symbol sends at most ``limit`` rows per input task. Spark inserts
    that limit for caps up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); raise the setting with the cap."""
    w = Window.partitionBy("symbol").orderBy(order)
    return df.where(c("symbol").isNotNull()).withColumn("_k", F.row_number().over(w)).where(c("_k") <= limit).drop("_k")


def bars_with_trades(bars: DataFrame, trades: DataFrame, limit: int = 1000) -> DataFrame:
    """A many-to-many pairing of bars and trades on symbol, capped at
    ``limit`` rows.

    No more than ``limit`` bars and ``limit`` trades of one symbol can be
    needed: a symbol with both gives at least min(pairs, limit) pairs from
    them. So each side is cut to ``limit`` rows per symbol before the join,
    the shuffle carries a bounded number of rows per symbol instead of both
    tables, and the result still has min(all pairs, limit) rows.
    """
    b = _first_per_symbol(bars.select(c("id").alias("bar_id"), "symbol", "timestamp", "close"), "bar_id", limit)
    t = _first_per_symbol(
        trades.select(c("id").alias("trade_id"), "symbol", "side", "quantity", "price", "created_at"), "trade_id", limit)
    return b.join(t, "symbol", "inner").limit(limit)


def trades_without_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Trades whose symbol (exact text) has no bar at all."""
    with_bars = bars.select("symbol").where(c("symbol").isNotNull()).distinct()
    return trades.select("id", "symbol").join(with_bars, "symbol", "left_anti").select("id", "symbol")


def user_activity(trades: DataFrame, users: DataFrame, hours: int = 24, as_of=DEFAULT_TRADES_AS_OF) -> DataFrame:
    """Per user with trades created in the last ``hours`` hours: trade count,
    distinct symbols, and exact decimal amounts bought and sold.

    Aggregated per (user, symbol) first and then per user, which counts
    distinct symbols without expanding rows; the users join comes after the
    aggregation, on one row per user.
    """
    end = parse_time(as_of)
    recent = trades.where((c("created_at") >= ts_lit(end - dt.timedelta(hours=hours))) & (c("created_at") <= ts_lit(end)))
    amount = c("quantity") * c("price")
    zero = F.lit(0).cast("decimal(38,8)")
    per_symbol = recent.groupBy("user_id", "symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(c("side") == "BUY", amount)).alias("_b"),
        F.sum(F.when(c("side") == "SELL", amount)).alias("_s"),
    )
    per_user = per_symbol.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("trade_count"),
        F.count("symbol").cast("bigint").alias("symbols_traded"),
        F.coalesce(F.sum("_b").cast("decimal(38,8)"), zero).alias("total_bought"),
        F.coalesce(F.sum("_s").cast("decimal(38,8)"), zero).alias("total_sold"),
    )
    names = users.select(c("id").alias("user_id"), "username")
    return per_user.join(names, "user_id", "inner").select(
        "user_id", "username", "trade_count", "symbols_traded", "total_bought", "total_sold"
    )


def strategy_trade_counters(strategies: DataFrame, new_trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fold newly inserted trades into each strategy's JSON metrics.

    ``total_trades`` grows by the number of new trades and
    ``last_trade_time`` becomes the insert time; every other key survives
    with its value untouched (values are carried as variants). Null or
    unparsable JSON starts as an empty object. Strategies without new trades
    keep their JSON.
    """
    counts = new_trades.groupBy("strategy_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = strategies.select("id", "performance_metrics").join(
        counts.withColumnRenamed("strategy_id", "id"), "id", "left"
    )
    metrics = F.coalesce(F.from_json(c("performance_metrics"), "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    old_total = F.coalesce(F.get_json_object(c("performance_metrics"), "$.total_trades").try_cast("bigint"), F.lit(0))
    new_total = (old_total + c("_n")).cast("bigint")
    stamp = F.date_format(ts_lit(as_of), "yyyy-MM-dd HH:mm:ss")
    rest = F.map_filter(metrics, lambda k, v: ~k.isin("total_trades", "last_trade_time"))
    updated = F.map_concat(
        rest,
        F.create_map(
            F.lit("total_trades"), F.parse_json(new_total.cast("string")),
            F.lit("last_trade_time"), F.parse_json(F.concat(F.lit('"'), stamp, F.lit('"'))),
        ),
    )
    has_new = c("_n").isNotNull() & (c("_n") > 0)
    pm = F.when(has_new, F.to_json(updated)).otherwise(c("performance_metrics"))
    return joined.select(
        "id",
        F.when(has_new, new_total).otherwise(F.get_json_object(c("performance_metrics"), "$.total_trades").try_cast("bigint")).alias("total_trades"),
        F.when(has_new, stamp).otherwise(F.get_json_object(c("performance_metrics"), "$.last_trade_time")).alias("last_trade_time"),
        pm.alias("performance_metrics"),
    )


def fills(trades: DataFrame) -> DataFrame:
    """Trades of which something was executed, whatever their status, with
    trimmed, upper-case ``side`` and ``symbol``."""
    executed = trades.where((c("filled_quantity") > 0) & c("filled_price").isNotNull() & c("executed_at").isNotNull())
    return executed.withColumns({name: F.upper(F.trim(name)) for name in ("side", "symbol")})


def execution_slippage(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """What every fill cost against the last market price before it.

    The market price is that of the symbol's latest valid tick at or before the
    execution, however old. Ticks and fills are ordered together, one symbol
    and day at a time, and the last tick is carried over days without one.
    """
    executed = fills(trades).select(
        "symbol", c("executed_at").alias("at"), F.lit(1).alias("kind"), c("id").alias("trade_id"), "side",
        c("filled_price").cast("double").alias("paid"))
    market = valid_ticks(ticks).select(
        "symbol", c("ts").alias("at"), F.lit(0).alias("kind"), F.struct("ts", "tick_id", "price").alias("tick"))
    both = executed.unionByName(market, allowMissingColumns=True)
    # Ticks stamped at the very time of a fill sort before it.
    found = running_max_before(both, ["symbol"], F.to_date("at"), ["at", "kind"], "tick", "last").where("kind = 1")
    cost = F.when(c("side") == "BUY", c("paid") - c("last.price")).when(c("side") == "SELL", c("last.price") - c("paid"))
    return found.select("trade_id", c("last.ts").alias("market_ts"), c("last.price").alias("market_price"), cost.alias("slippage"))


def _until(df: DataFrame, keys: list[str], end: Column) -> DataFrame:
    """Adds ``until``: the last day that a row of a daily state holds, before the next row of its ``keys``, or ``end``."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return df.withColumn("until", F.coalesce(F.date_sub(following, 1), end))


def _each_day(df: DataFrame) -> DataFrame:
    """Each row repeated for every ``day`` to its ``until``."""
    return df.withColumn("day", F.explode(F.sequence("day", "until"))).drop("until")


def _by_month(df: DataFrame) -> DataFrame:
    """Each row cut into one for every ``month`` between its ``day`` and ``until``."""
    months = df.withColumn("month", F.explode(F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))))
    return months.withColumns({"day": F.greatest("day", "month"), "until": F.least("until", F.last_day("month"))})


def _so_far(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Daily changes added up. A key has at most one row a day."""
    along = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(name).over(along))


def strategy_equity_curve(trades: DataFrame, bars: DataFrame, end_date="2024-12-31") -> DataFrame:
    """Cash, market value of open positions and equity of each strategy for
    every day from its first fill to ``end_date``.

    Fills are summed per day before anything is ordered, so a busy strategy or
    symbol has at most one row a day. Positions meet prices by symbol and
    month, as spans of days beside the month's closes. Only where all spans of a
    strategy's month are together do they become days, which are added up
    on the spot: the days of single positions, many times the fills, are never moved or
    sorted. A position without any price so far adds nothing and is counted.
    """
    end = F.lit(parse_date(end_date))
    sign = F.when(c("side") == "BUY", 1).otherwise(-1)
    moves = fills(trades).where(c("side").isin("BUY", "SELL") & (F.to_date("executed_at") <= end)).select(
        "strategy_id", "symbol", F.to_date("executed_at").alias("day"), (sign * c("filled_quantity")).cast("decimal(11,4)").alias("held"),
        (-sign * (c("filled_quantity") * c("filled_price")) - F.coalesce("commission", F.lit(0).cast(MONEY))).cast("decimal(28,8)").alias("cash"))

    cash = moves.groupBy("strategy_id", "day").agg(F.sum("cash").alias("cash"))
    cash = _by_month(_until(_so_far(cash, ["strategy_id"], "cash"), ["strategy_id"], end))

    position = ["strategy_id", "symbol"]
    held = moves.where("strategy_id IS NOT NULL").groupBy(*position, "day").agg(F.sum("held").alias("held"))
    held = _by_month(_until(_so_far(held, position, "held"), position, end).where("held <> 0"))
    newest_first = F.struct((-F.unix_micros("timestamp")).alias("age"), "data_type", "created_at", "id", "close")
    prices = bars.select(F.upper(F.trim("symbol")).alias("symbol"), F.to_date("timestamp").alias("day"), newest_first.alias("bar")).where(
        c("day") <= end).groupBy("symbol", "day").agg(F.min("bar").getField("close").alias("close"))
    # A symbol has a close for every day since its first, so a month's closes are told apart by their place.
    closes = _each_day(_until(prices, ["symbol"], end)).groupBy("symbol", F.trunc("day", "month").alias("month")).agg(
        F.min("day").alias("since"), F.sort_array(F.collect_list(F.struct("day", "close"))).getField("close").alias("closes"))

    spans = held.join(closes, ["symbol", "month"], "left").drop("symbol").unionByName(cash, allowMissingColumns=True)
    days = _each_day(spans.repartition("strategy_id", "month")).withColumn("close", F.get("closes", F.date_diff("day", "since")))
    amount = "decimal(38,8)"
    worth = F.coalesce(c("value").cast(amount), F.lit(0).cast(amount))
    return days.groupBy("strategy_id", "month", "day").agg(
        F.max("cash").alias("cash"), F.sum((c("held").cast("decimal(20,4)") * c("close")).cast("decimal(32,8)")).alias("value"),
        F.count_if(c("held").isNotNull() & c("close").isNull()).alias("unpriced"),
    ).select(
        "strategy_id", "day", c("cash").cast(amount).alias("cash"), worth.alias("market_value"),
        (c("cash").cast("decimal(37,8)") + worth.cast("decimal(37,8)")).cast(amount).alias("equity"),
        c("unpriced").cast("bigint").alias("unpriced_symbols"))
