"""Feature and text jobs: metric features, one-hot frames, feature sets of
a symbol's bars, headline sentiment and the combined history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import features as X
from barsmith.operators import ingest as I
from barsmith.plans.backtest import busiest_symbol
from barsmith.plans.ingest import INGEST_VENDOR_BARS_SQL
from barsmith.session import run_folder
from barsmith.sources.tables import append_table, read_table

c = F.col


def coerce_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric samples as numeric rows (value = metric_value)."""
    metrics = read_table(spark, tables_dir, "system_metrics").withColumnRenamed("metric_value", "value")
    return X.coerce_features(metrics)


def store_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows for every listed symbol from its vendor bars (time in
    epoch seconds, the close as value, no outcome known so 1), appended to
    ``out_dir/features``; a listed symbol without bars gets one default
    row. Returns what was stored."""
    bars = I.vendor_bars(read_table(spark, tables_dir, "vendor_responses"), read_table(spark, tables_dir, "symbols"))
    features = bars.select("symbol", X.epoch_seconds(c("timestamp")).alias("timestamp"),
                           X.numeric_value(c("close")).alias("value"))
    rows = X.feature_rows(read_table(spark, tables_dir, "symbols"), features)
    target = (out_dir or run_folder(spark, "store_features")) + "/features"
    append_table(rows, target)
    return spark.read.parquet(target)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric samples with metric_name and metadata one-hot encoded."""
    return X.one_hot_encode(read_table(spark, tables_dir, "system_metrics"))


def prepare_features(spark: SparkSession, tables_dir: str, symbol: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """A symbol's bars from the vendor responses as features: numeric
    columns coerced (time in epoch seconds), data_type and source one-hot
    encoded. The narrow features (time, close and outcome) are appended to
    ``out_dir/features``; the wide frame is returned."""
    bars = I.vendor_bars(read_table(spark, tables_dir, "vendor_responses"), read_table(spark, tables_dir, "symbols"))
    symbol = symbol if symbol is not None else busiest_symbol(bars)
    mine = bars.where(c("symbol") == symbol)
    numeric = ["open", "high", "low", "close", "volume", "vwap", "number_of_trades"]
    wide = mine.select(
        "symbol", X.epoch_seconds(c("timestamp")).alias("timestamp"),
        *[X.numeric_value(c(x)).alias(x) for x in numeric], "data_type", "source",
    )
    target = out_dir or run_folder(spark, "prepare_features")
    wanted = spark.createDataFrame([(symbol,)], "symbol string")
    append_table(X.feature_rows(wanted, wide.withColumnRenamed("close", "value")), f"{target}/features")
    return X.one_hot_encode(wide, ["data_type", "source"])


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every stored news headline."""
    news = I.news_items(read_table(spark, tables_dir, "vendor_responses")).select("url", "symbol", "title")
    return X.score_sentiment(news, X.lexicon_table(spark), "title", ["url"])


def history_series(vendor: DataFrame, tags: dict[str, str] | None = None) -> DataFrame:
    """Series from several vendor sources in one long table: company
    filings (market capitalisation per ticker-detail call) and quotes
    (last price per quote call), each row tagged with its source's tag."""
    tags = tags or {"details": "FILING", "quote": "QUOTE"}
    filings = I.fundamentals(vendor).select(
        "symbol", F.col("report_date").cast("timestamp").alias("observed_at"),
        F.lit("market_cap").alias("series"), c("market_cap").alias("value"),
        F.lit("details").alias("source"), c("response_id"),
    )
    quotes = I.quotes(vendor).where(c("status") == "ok").select(
        "symbol", c("timestamp").alias("observed_at"), F.lit("price").alias("series"), c("price").alias("value"),
        F.lit("quote").alias("source"), c("response_id"),
    )
    combined = filings.unionByName(quotes, allowMissingColumns=True)
    tag = None
    for source, name in tags.items():
        tag = F.when(c("source") == source, name) if tag is None else tag.when(c("source") == source, name)
    return combined.withColumn("tag", tag)


def combine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "combine_history") + "/history"
    append_table(history_series(read_table(spark, tables_dir, "vendor_responses")), out)
    return spark.read.parquet(out)


COERCE_FEATURES_SQL = """
SELECT id, epoch_ms("timestamp") / 1000.0 AS "timestamp",
       CASE WHEN metric_value IS NULL OR isnan(metric_value) THEN 0.0 ELSE metric_value END AS value,
       1 AS trade_outcome
FROM system_metrics
"""

STORE_FEATURES_SQL = f"""
WITH b AS ({INGEST_VENDOR_BARS_SQL}),
wanted AS (SELECT DISTINCT symbol FROM symbols WHERE symbol IS NOT NULL)
SELECT b.symbol, epoch_ms(b."timestamp") / 1000.0 AS "timestamp",
       CASE WHEN b.close IS NULL OR isnan(CAST(b.close AS DOUBLE)) THEN 0.0 ELSE CAST(b.close AS DOUBLE) END AS value,
       1 AS trade_outcome
FROM b WHERE b.symbol IN (SELECT symbol FROM wanted)
UNION ALL
SELECT symbol, 0.0, 0.0, 1 FROM wanted WHERE symbol NOT IN (SELECT symbol FROM b WHERE symbol IS NOT NULL)
"""
