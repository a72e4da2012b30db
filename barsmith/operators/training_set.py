"""Training rows for models of trades: what was known before each trade, and how it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.lag import running_max_before

c = F.col
INDICATORS = ("ma_20", "rsi_14", "ema_12", "ema_26")
NEWS_DAYS = 7


def _latest_known(moments: DataFrame, facts: DataFrame) -> DataFrame:
    """For each moment (trade_id, symbol, at) the greatest ``fact`` of the
    symbol that was known ``at`` that moment or earlier."""
    both = moments.withColumn("asks", F.lit(1)).unionByName(facts.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    return running_max_before(both, ["symbol"], F.to_date("at"), ["at", "asks"], "fact", "known").where("asks = 1").select("trade_id", "known.*")


def _news_before(moments: DataFrame, news: DataFrame) -> DataFrame:
    """News of the symbol in the days before each moment. Time is cut into spans
    of that length, and news also stand in the next span, so each span has all it needs."""
    span = F.floor(F.date_diff("at", F.lit("1970-01-01").cast("date")) / NEWS_DAYS)
    dated = news.where(c("timestamp").isNotNull()).select(F.upper(F.trim("symbol")).alias("symbol"), c("timestamp").alias("at"), F.lit(1).alias("item"))
    both = moments.withColumn("span", span).unionByName(
        dated.withColumn("span", F.explode(F.array(span, span + 1))), allowMissingColumns=True).withColumn("micros", F.unix_micros("at"))
    before = Window.partitionBy("symbol", "span").orderBy("micros").rangeBetween(-NEWS_DAYS * 86_400_000_000, -1)
    return both.withColumn("news_count", F.count("item").over(before)).where("item IS NULL").select("trade_id", "news_count")


def trade_training_set(trades: DataFrame, indicators: DataFrame, fundamentals: DataFrame, news: DataFrame, round_trips: DataFrame) -> DataFrame:
    """One row per trade: features from before its creation and ``trade_outcome``,
    1 if the positions that it opened closed with a profit, 0 if not, null if none is closed.

    A daily bar is known once its day is over, fundamentals from the day after
    their report on. Each source answers for all trades on its own, and the answers
    are put together by trade. The inputs are read more than once, so they should be stored tables.
    """
    moments = trades.select(c("id").alias("trade_id"), F.upper(F.trim("symbol")).alias("symbol"), c("created_at").alias("at"))
    # Bars of several data types or spellings of a symbol may share a time; the first by name counts.
    bars = indicators.groupBy(F.upper(F.trim("symbol")).alias("symbol"), "timestamp").agg(
        F.min(F.struct("data_type", c("symbol").alias("spelling"), *INDICATORS)).alias("bar"))
    bar_facts = bars.select("symbol", (c("timestamp") + F.expr("INTERVAL 24 HOURS")).alias("at"),
                            F.struct("timestamp", *[c(f"bar.{name}") for name in INDICATORS]).alias("fact"))
    reports = fundamentals.select(F.upper(F.trim("symbol")).alias("symbol"), F.date_add("report_date", 1).cast("timestamp").alias("at"),
                                  F.struct("report_date", "response_id", "sector", "market_cap").alias("fact"))
    outcomes = round_trips.groupBy(c("open_trade_id").alias("trade_id")).agg((F.sum("profit") > 0).cast("int").alias("trade_outcome"))

    answers = _latest_known(moments, bar_facts).select("trade_id", *INDICATORS)
    for more in (_latest_known(moments, reports).select("trade_id", "sector", "market_cap"), _news_before(moments, news), outcomes):
        answers = answers.unionByName(more, allowMissingColumns=True)
    columns = [*INDICATORS, "sector", "market_cap", "news_count", "trade_outcome"]
    return answers.groupBy("trade_id").agg(*[F.max(name).alias(name) for name in columns])
