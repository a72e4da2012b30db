"""Jobs on closed and open positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import ingest as I
from barsmith.operators import positions as P
from barsmith.operators.indicators import technical_indicators
from barsmith.operators.training_set import trade_training_set as training_set
from barsmith.session import run_folder
from barsmith.sources.tables import read_table, read_tables


def match_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and outcome of every closed position, buys and sells matched first in, first out."""
    return P.match_round_trips(read_table(spark, tables_dir, "trades"))


def portfolio_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure and one-day value at risk of every user with open positions at the end of 2024."""
    return P.portfolio_value_at_risk(*read_tables(spark, tables_dir, "trades", "market_data"))


def trade_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade with what was known before it and how the position that it opened ended."""
    trades, bars, vendor = read_tables(spark, tables_dir, "trades", "market_data", "vendor_responses")
    out = run_folder(spark, "trade_training_set")
    sources = {"indicators": technical_indicators(bars), "fundamentals": I.fundamentals(vendor), "news": I.news_items(vendor),
               "round_trips": P.match_round_trips(trades)}
    for name, rows in sources.items():
        rows.write.parquet(f"{out}/{name}")
    return training_set(trades, *[spark.read.parquet(f"{out}/{name}") for name in sources])


MATCH_ROUND_TRIPS_SQL = """
WITH f AS (
  SELECT id, strategy_id, upper(trim(symbol)) AS symbol, upper(trim(side)) AS side, executed_at, filled_price AS price, filled_quantity AS units
  FROM trades
  WHERE filled_quantity > 0 AND filled_price IS NOT NULL AND executed_at IS NOT NULL AND upper(trim(side)) IN ('BUY', 'SELL')
),
r AS (SELECT *, sum(units) OVER (PARTITION BY strategy_id, symbol, side ORDER BY executed_at, id) AS upto FROM f),
pairs AS (
  SELECT b.strategy_id, b.symbol, (b.executed_at, b.id) < (s.executed_at, s.id) AS long, b.id AS buy, s.id AS sell,
         least(b.upto, s.upto) - greatest(b.upto - b.units, s.upto - s.units) AS quantity, s.price - b.price AS gain
  FROM r b JOIN r s ON b.strategy_id = s.strategy_id AND b.symbol = s.symbol
  WHERE b.side = 'BUY' AND s.side = 'SELL' AND b.upto - b.units < s.upto AND s.upto - s.units < b.upto
)
SELECT CASE WHEN long THEN buy ELSE sell END AS open_trade_id, CASE WHEN long THEN sell ELSE buy END AS close_trade_id,
       strategy_id, symbol, quantity, quantity * gain AS profit, (gain > 0)::INT AS trade_outcome
FROM pairs
"""

PORTFOLIO_VALUE_AT_RISK_SQL = """
WITH held AS (
  SELECT user_id, upper(trim(symbol)) AS symbol, sum(CASE upper(trim(side)) WHEN 'BUY' THEN filled_quantity ELSE -filled_quantity END) AS held
  FROM trades
  WHERE filled_quantity > 0 AND filled_price IS NOT NULL AND executed_at IS NOT NULL AND upper(trim(side)) IN ('BUY', 'SELL')
    AND (executed_at AT TIME ZONE 'UTC')::DATE <= DATE '2024-12-31'
  GROUP BY ALL HAVING held <> 0
),
prices AS (
  SELECT upper(trim(symbol)) AS symbol, ("timestamp" AT TIME ZONE 'UTC')::DATE AS d, close FROM market_data
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)), ("timestamp" AT TIME ZONE 'UTC')::DATE
                             ORDER BY "timestamp" DESC, data_type, created_at, id) = 1
),
weekdays AS (
  SELECT d::DATE AS day FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
  WHERE isodow(d) < 6 ORDER BY day DESC LIMIT 253
),
daily AS (
  SELECT w.symbol, w.day, close::DOUBLE AS price, lag(close::DOUBLE) OVER (PARTITION BY w.symbol ORDER BY w.day) AS previous
  FROM (SELECT DISTINCT symbol, day FROM held, weekdays) w ASOF LEFT JOIN prices p ON w.symbol = p.symbol AND w.day >= p.d
),
valued AS (
  SELECT user_id, h.symbol, coalesce(held * close, 0) AS worth
  FROM (SELECT *, DATE '2024-12-31' AS day FROM held) h ASOF LEFT JOIN prices p ON h.symbol = p.symbol AND h.day >= p.d
),
losses AS (
  SELECT user_id, day, -sum(worth::DOUBLE * CASE WHEN previous <> 0 AND price IS NOT NULL THEN price / previous - 1 ELSE 0 END) AS loss
  FROM valued JOIN daily USING (symbol) WHERE day > (SELECT min(day) FROM weekdays) GROUP BY ALL
),
risks AS (
  SELECT user_id, greatest(loss, 0) AS value_at_risk FROM losses QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loss DESC) = 13
)
SELECT user_id, sum(abs(worth)) AS exposure, any_value(value_at_risk) AS value_at_risk FROM valued JOIN risks USING (user_id) GROUP BY user_id
"""
