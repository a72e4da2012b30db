"""Jobs joining trades with strategies, users and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import trading as T
from barsmith.plans.ticks import VALID_TICKS_SQL
from barsmith.session import run_folder
from barsmith.sources.tables import read_table, read_tables


def trades_with_strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trades_with_strategy(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "strategies"))


def trades_at_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, strategies, bars = read_tables(spark, tables_dir, "trades", "strategies", "market_data")
    return T.trades_at_bar(trades, strategies, bars)


def bars_with_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.bars_with_trades(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "trades"))


def trades_without_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trades_without_bars(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "market_data"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.user_activity(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "users"))


def strategy_trade_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treat every stored trade as newly inserted and store the updated
    strategies."""
    strategies = read_table(spark, tables_dir, "strategies")
    counters = T.strategy_trade_counters(strategies, read_table(spark, tables_dir, "trades"))
    out = run_folder(spark, "strategy_trade_counters") + "/strategies"
    updated = strategies.drop("performance_metrics").join(
        counters.select("id", "performance_metrics"), "id", "inner"
    ).select(*strategies.columns)
    updated.write.parquet(out)
    return counters


def execution_slippage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every fill cost against the last tick before it."""
    return T.execution_slippage(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "ticks"))


def strategy_equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cash, position value and equity of every strategy up to the end of 2024."""
    return T.strategy_equity_curve(read_table(spark, tables_dir, "trades"), read_table(spark, tables_dir, "market_data"))


TRADES_WITH_STRATEGY_SQL = """
SELECT t.id, t.symbol, t.strategy_id, s.strategy_name, t.side, t.quantity, t.price, t.status, t.created_at
FROM trades t JOIN strategies s ON t.strategy_id = s.id
WHERE t.created_at >= TIMESTAMPTZ '2024-12-24 00:00:00+00' AND t.created_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
"""

TRADES_AT_BAR_SQL = """
WITH stored AS (
  SELECT * FROM market_data
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) = 1
)
SELECT t.id AS trade_id, b.data_type, t.symbol, s.strategy_name, t.executed_at, b.close
FROM trades t
JOIN strategies s ON t.strategy_id = s.id
JOIN stored b ON b.symbol = t.symbol AND b."timestamp" = t.executed_at
WHERE t.executed_at IS NOT NULL
"""

TRADES_WITHOUT_BARS_SQL = """
SELECT id, symbol FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM market_data m WHERE m.symbol = t.symbol)
"""

USER_ACTIVITY_SQL = """
SELECT t.user_id, u.username,
       CAST(count(*) AS BIGINT) AS trade_count,
       CAST(count(DISTINCT t.symbol) AS BIGINT) AS symbols_traded,
       CAST(coalesce(sum(CASE WHEN t.side = 'BUY' THEN t.quantity * t.price END), 0) AS DECIMAL(38,8)) AS total_bought,
       CAST(coalesce(sum(CASE WHEN t.side = 'SELL' THEN t.quantity * t.price END), 0) AS DECIMAL(38,8)) AS total_sold
FROM trades t JOIN users u ON t.user_id = u.id
WHERE t.created_at >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND t.created_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
GROUP BY t.user_id, u.username
"""

EXECUTION_SLIPPAGE_SQL = f"""
WITH t AS ({VALID_TICKS_SQL}),
latest AS (SELECT symbol, ts, arg_max(price, tick_id) AS price FROM t GROUP BY symbol, ts),
f AS (
  SELECT id, upper(trim(symbol)) AS symbol, upper(trim(side)) AS side, executed_at, filled_price::DOUBLE AS paid
  FROM trades WHERE filled_quantity > 0 AND filled_price IS NOT NULL AND executed_at IS NOT NULL
)
SELECT f.id AS trade_id, l.ts AS market_ts, l.price AS market_price,
       CASE side WHEN 'BUY' THEN paid - price WHEN 'SELL' THEN price - paid END AS slippage
FROM f ASOF LEFT JOIN latest l ON f.symbol = l.symbol AND f.executed_at >= l.ts
"""

STRATEGY_EQUITY_CURVE_SQL = """
WITH f AS (
  SELECT strategy_id, upper(trim(symbol)) AS symbol, (executed_at AT TIME ZONE 'UTC')::DATE AS d, commission,
         CASE upper(trim(side)) WHEN 'BUY' THEN filled_quantity ELSE -filled_quantity END AS q, filled_price AS p
  FROM trades
  WHERE filled_quantity > 0 AND filled_price IS NOT NULL AND executed_at IS NOT NULL
    AND upper(trim(side)) IN ('BUY', 'SELL') AND (executed_at AT TIME ZONE 'UTC')::DATE <= DATE '2024-12-31'
),
days AS (
  SELECT strategy_id, unnest(generate_series(min(d)::TIMESTAMP, TIMESTAMP '2024-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM f GROUP BY strategy_id
),
moves AS (SELECT strategy_id, d, sum(-q * p - commission) AS cash FROM f GROUP BY ALL),
cash AS (
  SELECT days.strategy_id, day, sum(coalesce(cash, 0)) OVER (PARTITION BY days.strategy_id ORDER BY day) AS cash
  FROM days LEFT JOIN moves m ON m.strategy_id = days.strategy_id AND m.d = day
),
changes AS (SELECT strategy_id, symbol, d, sum(q) AS q FROM f GROUP BY ALL),
held AS (
  SELECT n.strategy_id, n.symbol, day, sum(coalesce(m.q, 0)) OVER (PARTITION BY n.strategy_id, n.symbol ORDER BY day) AS held
  FROM (SELECT DISTINCT strategy_id, symbol FROM f) n JOIN days USING (strategy_id)
  LEFT JOIN changes m ON m.strategy_id = n.strategy_id AND m.symbol IS NOT DISTINCT FROM n.symbol AND m.d = day
),
prices AS (
  SELECT upper(trim(symbol)) AS symbol, ("timestamp" AT TIME ZONE 'UTC')::DATE AS d, close FROM market_data
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), ("timestamp" AT TIME ZONE 'UTC')::DATE
                             ORDER BY "timestamp" DESC, data_type, created_at, id) = 1
),
worth AS (
  SELECT strategy_id, day, sum(held * close) AS market_value, count(*) FILTER (close IS NULL) AS unpriced
  FROM (SELECT * FROM held WHERE held <> 0) h ASOF LEFT JOIN prices p ON h.symbol = p.symbol AND h.day >= p.d
  GROUP BY ALL
)
SELECT c.strategy_id, c.day, cash, coalesce(market_value, 0) AS market_value, cash + coalesce(market_value, 0) AS equity,
       coalesce(unpriced, 0) AS unpriced_symbols
FROM cash c LEFT JOIN worth w USING (strategy_id, day)
"""
