"""Data-quality jobs over the stored tables, with DuckDB statements of
their results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import quality as Q
from barsmith.schemas import BAR_COLUMNS
from barsmith.session import run_folder
from barsmith.sources.tables import read_table, read_tables


def check_bar_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_bar_constraints(read_table(spark, tables_dir, "market_data"))


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_bars(read_table(spark, tables_dir, "market_data"))


def admit_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.admit_bars(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def check_trade_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_trade_constraints(read_table(spark, tables_dir, "trades"))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique_keys(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "market_data"))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    strategies, users, trades = read_tables(spark, tables_dir, "strategies", "users", "trades")
    return Q.check_foreign_keys(strategies, users, trades)


def integrity_report(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Violations per integrity check. With ``fail`` any violation ends the job with an error."""
    report = Q.integrity_report(*read_tables(spark, tables_dir, "trades", "users", "market_data"))
    return Q.raise_on_failures(report) if fail else report


def validate_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_strict(read_table(spark, tables_dir, "market_data"))


def find_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.find_data_gaps(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each symbol's daily bar series is between its first and
    last bar."""
    return Q.data_coverage(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def write_curated(curated: DataFrame, out_dir: str) -> dict[str, str]:
    """Store curated bars in one pass, partitioned by outcome.

    ``outcome=accepted`` is the clean bar table, partitioned further by UTC
    ``bar_date``; ``outcome=rejected`` and ``outcome=duplicate`` together are
    the quarantine, each row with its reasons. The quarantine is small next
    to the clean table, so it is not split by day: that would write one small
    file per day and task. The ``rebalance`` hint lets adaptive execution
    split a hot day over several tasks and merge small ones. Returns the
    folder of each part.
    """
    outcome = F.when(F.col("duplicate"), F.lit("duplicate")).when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    reasons = F.when(F.col("duplicate"), F.array(F.lit("duplicate"))).otherwise(F.col("reasons"))
    staged = curated.select(
        *BAR_COLUMNS, "accepted", reasons.alias("reasons"), outcome.alias("outcome"),
        F.when(outcome == "accepted", F.to_date("timestamp")).alias("bar_date"),
    )
    (staged.hint("rebalance", "outcome", "bar_date")
        .sortWithinPartitions("outcome", "bar_date", "symbol", "timestamp")
        .write.partitionBy("outcome", "bar_date").parquet(out_dir))
    return {k: f"{out_dir}/outcome={k}" for k in ("accepted", "rejected", "duplicate")}


def curate_market_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the bar table and store it; returns one row per kept natural
    key, read back from what was stored."""
    curated = Q.curate_bars(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))
    out = run_folder(spark, "curate_market_data") + "/bars"
    write_curated(curated, out)
    stored = spark.read.parquet(out).where(F.col("outcome") != "duplicate")
    return stored.select(*[c for c in BAR_COLUMNS if c != "updated_at"], "accepted", "reasons")


def curate_trading_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store accounts, strategies and trades as one consistent set and report
    what became of each row. Every table is written once, with accepted rows,
    which carry their new ``user_id``, and quarantined ones in folders of their own."""
    out, reports = run_folder(spark, "curate_trading_tables"), []
    judged = Q.curate_trading_tables(*read_tables(spark, tables_dir, "users", "strategies", "trades"))
    for name, rows in judged.items():
        accepted = F.size("reasons") == 0
        if "user_id" in rows.columns:
            rows = rows.withColumn("user_id", F.when(accepted, F.col("owner_id")).otherwise(F.col("user_id")))
        rows.withColumn("accepted", accepted).write.partitionBy("accepted").parquet(f"{out}/{name}")
        reports.append(spark.read.parquet(f"{out}/{name}").select(
            F.lit(name).alias("table_name"), "id", F.col("owner_id").alias("user_id"), F.col("accepted").cast("boolean").alias("accepted"), "reasons"))
    return reduce(DataFrame.unionByName, reports)


CHECK_BAR_CONSTRAINTS_SQL = """
SELECT id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT id, list_filter([
    CASE WHEN NOT (high >= low AND high >= open AND high >= close AND low <= open AND low <= close) THEN 'chk_prices' END,
    CASE WHEN NOT (volume >= 0) THEN 'chk_volume' END,
    CASE WHEN symbol IS NULL OR "timestamp" IS NULL OR data_type IS NULL OR open IS NULL OR high IS NULL
              OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'not_null' END,
    CASE WHEN data_type NOT IN ('STOCK', 'OPTION', 'FOREX', 'CRYPTO') THEN 'data_type' END,
    CASE WHEN length(symbol) > 20 THEN 'symbol_length' END,
    CASE WHEN length(source) > 20 THEN 'source_length' END
  ], lambda x: x IS NOT NULL) AS v
  FROM market_data
)
"""

VALIDATE_BARS_SQL = """
SELECT symbol, len(e) = 0 AS valid, e AS errors, n AS row_count FROM (
  SELECT symbol, count(*) AS n, list_filter([
    CASE WHEN NOT bool_and(coalesce(low <= open AND open <= high AND low <= close AND close <= high, false))
         THEN 'price_consistency' END,
    CASE WHEN NOT bool_and(coalesce(volume >= 0 AND vwap > 0, false)) THEN 'positive_values' END
  ], lambda x: x IS NOT NULL) AS e
  FROM market_data GROUP BY symbol
)
"""

ADMIT_BARS_SQL = """
SELECT m.id,
       (CASE WHEN s.symbol IS NULL THEN 'unknown_symbol'
             WHEN m."timestamp" > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'future_timestamp' END) IS NULL AS admitted,
       CASE WHEN s.symbol IS NULL THEN 'unknown_symbol'
            WHEN m."timestamp" > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'future_timestamp' END AS reason
FROM market_data m LEFT JOIN (SELECT DISTINCT symbol FROM symbols) s ON m.symbol = s.symbol
"""

CHECK_TRADE_CONSTRAINTS_SQL = """
SELECT id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT id, list_filter([
    CASE WHEN NOT (quantity > 0) THEN 'chk_quantity' END,
    CASE WHEN NOT (price > 0) THEN 'chk_price' END,
    CASE WHEN NOT (filled_quantity <= quantity) THEN 'chk_filled' END,
    CASE WHEN order_type NOT IN ('MARKET', 'LIMIT', 'STOP', 'STOP_LIMIT') THEN 'order_type' END,
    CASE WHEN side NOT IN ('BUY', 'SELL') THEN 'side' END,
    CASE WHEN asset_type NOT IN ('STOCK', 'OPTION', 'FOREX', 'CRYPTO') THEN 'asset_type' END,
    CASE WHEN status NOT IN ('PENDING', 'FILLED', 'CANCELLED', 'REJECTED') THEN 'status' END
  ], lambda x: x IS NOT NULL) AS v
  FROM trades
)
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH u AS (
  SELECT id, username AS key_text,
         first_value(id) OVER (PARTITION BY lower(trim(username)) ORDER BY created_at, id) AS kept_id
  FROM users WHERE username IS NOT NULL
),
b AS (
  SELECT id,
         symbol || '|' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '|' || data_type AS key_text,
         first_value(id) OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) AS kept_id
  FROM market_data WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND data_type IS NOT NULL
)
SELECT 'users' AS table_name, id, kept_id, key_text FROM u WHERE id <> kept_id
UNION ALL
SELECT 'market_data', id, kept_id, key_text FROM b WHERE id <> kept_id
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'strategies' AS child_table, id AS child_id, 'user_id' AS column_name, user_id AS missing_value
FROM strategies WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades', id, 'strategy_id', strategy_id
FROM trades WHERE strategy_id IS NOT NULL AND strategy_id NOT IN (SELECT id FROM strategies WHERE id IS NOT NULL)
UNION ALL
SELECT 'trades', id, 'user_id', user_id
FROM trades WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
"""

INTEGRITY_REPORT_SQL = """
WITH c AS (
  SELECT 'orphaned_trades' AS check_name,
         CAST((SELECT count(*) FROM trades t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.user_id)) AS BIGINT) AS n
  UNION ALL SELECT 'high_below_low', CAST((SELECT count(*) FROM market_data WHERE high < low) AS BIGINT)
  UNION ALL SELECT 'close_above_high', CAST((SELECT count(*) FROM market_data WHERE close > high) AS BIGINT)
  UNION ALL SELECT 'close_below_low', CAST((SELECT count(*) FROM market_data WHERE close < low) AS BIGINT)
)
SELECT check_name, n AS violation_count, n = 0 AS passed FROM c
"""

VALIDATE_STRICT_SQL = """
SELECT id, len(v) = 0 AS valid, v AS violations FROM (
  SELECT id, list_filter([
    CASE WHEN NOT coalesce(low <= open AND open <= high AND low <= close AND close <= high AND low <= high, false) THEN 'ohlc_order' END,
    CASE WHEN NOT coalesce(open > 0 AND high > 0 AND low > 0 AND close > 0, false) THEN 'price_positive' END,
    CASE WHEN NOT coalesce(open < 1000000 AND high < 1000000 AND low < 1000000 AND close < 1000000, false) THEN 'price_limit' END,
    CASE WHEN NOT coalesce(volume > 0, false) THEN 'volume_positive' END,
    CASE WHEN NOT coalesce(length(symbol) > 0 AND length(symbol) <= 20, false) THEN 'symbol_format' END,
    CASE WHEN NOT coalesce("timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00', false) THEN 'not_future' END
  ], lambda x: x IS NOT NULL) AS v
  FROM market_data
)
"""

FIND_DATA_GAPS_SQL = """
WITH d AS (SELECT symbol, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d, close FROM market_data),
spans AS (SELECT symbol, min(d) AS f, max(d) AS l FROM d GROUP BY symbol),
cal AS (
  SELECT sp.symbol, CAST(g.x AS DATE) AS missing_date, s.type
  FROM spans sp
  LEFT JOIN symbols s ON s.symbol = sp.symbol
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(sp.f AS TIMESTAMP), CAST(sp.l AS TIMESTAMP), INTERVAL 1 DAY)) AS x) g
)
SELECT symbol, missing_date FROM cal
WHERE (coalesce(type, '') = 'CRYPTO' OR isodow(missing_date) <= 5)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = cal.symbol AND d.d = cal.missing_date AND d.close IS NOT NULL)
"""

DATA_COVERAGE_SQL = """
WITH d AS (SELECT symbol, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d, close FROM market_data),
spans AS (SELECT symbol, min(d) AS f, max(d) AS l FROM d GROUP BY symbol),
cal AS (
  SELECT sp.symbol, CAST(g.x AS DATE) AS day, s.type
  FROM spans sp
  LEFT JOIN symbols s ON s.symbol = sp.symbol
  CROSS JOIN LATERAL (SELECT unnest(generate_series(CAST(sp.f AS TIMESTAMP), CAST(sp.l AS TIMESTAMP), INTERVAL 1 DAY)) AS x) g
),
expected AS (SELECT symbol, day FROM cal WHERE coalesce(type, '') = 'CRYPTO' OR isodow(day) <= 5),
valued AS (SELECT DISTINCT symbol, d AS day FROM d WHERE close IS NOT NULL),
counts AS (
  SELECT e.symbol, count(*) AS e_n, count(v.day) AS p_n
  FROM expected e LEFT JOIN valued v ON v.symbol = e.symbol AND v.day = e.day
  GROUP BY e.symbol
)
SELECT sp.symbol, sp.f AS first_date, sp.l AS last_date,
       CAST(coalesce(e_n, 0) AS BIGINT) AS expected_days, CAST(coalesce(p_n, 0) AS BIGINT) AS present_days,
       CAST(coalesce(e_n, 0) - coalesce(p_n, 0) AS BIGINT) AS missing_days,
       CASE WHEN coalesce(e_n, 0) = 0 THEN NULL ELSE coalesce(p_n, 0) / e_n END AS coverage
FROM spans sp LEFT JOIN counts c ON c.symbol = sp.symbol
"""

CURATE_MARKET_DATA_SQL = """
WITH n AS (
  SELECT * REPLACE (upper(trim(symbol)) AS symbol, upper(source) AS source) FROM market_data
),
k AS (
  SELECT * FROM n
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) = 1
),
j AS (
  SELECT k.*, s.symbol IS NOT NULL AS known, s.type AS stype
  FROM k LEFT JOIN symbols s ON s.symbol = k.symbol
),
r AS (
  SELECT *, list_filter([
    CASE WHEN NOT (high >= low) THEN 'high_low' END,
    CASE WHEN NOT (open >= low AND open <= high) THEN 'open_range' END,
    CASE WHEN NOT (close >= low AND close <= high) THEN 'close_range' END,
    CASE WHEN NOT (volume >= 0) THEN 'volume' END,
    CASE WHEN NOT known THEN 'unknown_symbol' END,
    CASE WHEN NOT ("timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00') THEN 'future' END,
    CASE WHEN stype IS NOT NULL AND data_type <> stype THEN 'type_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM j
)
SELECT id, symbol, "timestamp", data_type, open, high, low, close, volume, vwap, number_of_trades, source, created_at,
       len(reasons) = 0 AS accepted, reasons
FROM r
"""

CURATE_TRADING_TABLES_SQL = f"""
WITH u AS (
  SELECT id, first(id) OVER (PARTITION BY lower(trim(username)), CASE WHEN username IS NULL THEN id END ORDER BY created_at, id) AS owner
  FROM users
),
s AS (SELECT s.id, u.owner FROM strategies s LEFT JOIN u ON u.id = s.user_id),
broken AS (SELECT id FROM ({CHECK_TRADE_CONSTRAINTS_SQL}) WHERE NOT valid),
judged AS (
  SELECT 'users' AS table_name, id, owner AS user_id, CASE WHEN owner <> id THEN ['duplicate'] ELSE [] END AS reasons FROM u
  UNION ALL
  SELECT 'strategies', id, owner, CASE WHEN owner IS NULL THEN ['unknown_user'] ELSE [] END FROM s
  UNION ALL
  SELECT 'trades', t.id, u.owner,
         CASE WHEN u.owner IS NULL THEN ['unknown_user'] ELSE [] END || CASE WHEN s.owner IS NULL THEN ['unknown_strategy'] ELSE [] END
           || CASE WHEN t.id IN (SELECT id FROM broken) THEN ['constraint'] ELSE [] END
  FROM trades t LEFT JOIN u ON u.id = t.user_id LEFT JOIN s ON s.id = t.strategy_id
)
SELECT table_name, id, user_id, len(reasons) = 0 AS accepted, reasons FROM judged
"""
