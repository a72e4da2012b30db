"""Jobs over the stored bar table, run with their documented defaults.

Each job takes a Spark session and the folder holding the tables. The SQL
constants beside them state the same results in DuckDB's dialect over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars as B
from barsmith.operators.indicators import analysis_rows
from barsmith.operators.indicators import backtest_moving_average as backtest
from barsmith.operators.indicators import technical_indicators as technical
from barsmith.session import run_folder
from barsmith.sources.tables import read_table


def market_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day statistics per symbol as of 2025-01-01."""
    return B.market_stats(read_table(spark, tables_dir, "market_data"))


def vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-2024 VWAP of close per listed symbol."""
    return B.vwap(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.volatility(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def sharpe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.sharpe_ratio(read_table(spark, tables_dir, "market_data"), read_table(spark, tables_dir, "symbols"))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_returns(read_table(spark, tables_dir, "market_data"))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.latest_bar(read_table(spark, tables_dir, "market_data"))


def avg_close_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.avg_close_screen(read_table(spark, tables_dir, "market_data"))


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.distinct_symbols(read_table(spark, tables_dir, "market_data"))


def count_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STOCK bars stamped in calendar 2024."""
    return B.count_where(
        read_table(spark, tables_dir, "market_data"),
        {"data_type": "STOCK"},
        "2024-01-01T00:00:00+00:00",
        "2025-01-01T00:00:00+00:00",
    )


STORED_BARS_SQL = """
SELECT * FROM market_data
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp", data_type ORDER BY created_at, id) = 1
"""

_WINDOW_30D = """"timestamp" >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
  AND "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of every stored daily bar, also written as the technical analysis table."""
    out = run_folder(spark, "technical_indicators")
    technical(read_table(spark, tables_dir, "market_data")).write.parquet(f"{out}/indicators")
    found = spark.read.parquet(f"{out}/indicators")
    analysis_rows(found).write.parquet(f"{out}/technical_analysis")
    return found


def backtest_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth, greatest fall and entries of the moving-average strategy over 14, 20 and 50 bars, for every stored series."""
    return backtest(read_table(spark, tables_dir, "market_data"))


MARKET_STATS_SQL = f"""
WITH stored AS ({STORED_BARS_SQL})
SELECT symbol,
       CAST(avg(close) AS DOUBLE) AS avg_price,
       min(low) AS period_low,
       max(high) AS period_high,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       stddev_pop(CAST(close AS DOUBLE)) AS price_volatility
FROM stored
WHERE {_WINDOW_30D}
GROUP BY symbol
"""

# Exact decimal VWAP: sums in units of 1e-4, integer division rounded half
# away from zero.
VWAP_SQL = f"""
WITH stored AS ({STORED_BARS_SQL}),
sums AS (
  SELECT symbol,
         sum(CAST(close * 10000 AS HUGEINT) * volume) AS n,
         CAST(sum(volume) AS HUGEINT) AS v
  FROM stored
  WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND "timestamp" <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
  GROUP BY symbol
)
SELECT s.symbol,
       CAST(CASE WHEN v IS NULL OR v = 0 THEN 0
            ELSE sign(n) * sign(v) * ((abs(n) * 2 + abs(v)) // (2 * abs(v)))
            END AS DECIMAL(38,0)) / 10000 AS vwap_raw
FROM symbols s LEFT JOIN sums USING (symbol)
"""
VWAP_SQL = f"SELECT symbol, CAST(vwap_raw AS DECIMAL(10,4)) AS vwap FROM ({VWAP_SQL})"

VOLATILITY_SQL = f"""
WITH stored AS ({STORED_BARS_SQL}),
st AS (
  SELECT symbol, round(stddev_pop(CAST(close AS DOUBLE)), 4) AS v
  FROM stored WHERE {_WINDOW_30D} GROUP BY symbol
)
SELECT s.symbol, CAST(coalesce(v, 0) AS DECIMAL(10,4)) AS volatility
FROM symbols s LEFT JOIN st USING (symbol)
"""

SHARPE_RATIO_SQL = f"""
WITH stored AS ({STORED_BARS_SQL}),
w AS (SELECT * FROM stored WHERE {_WINDOW_30D}),
r AS (
  SELECT symbol,
         CASE WHEN lag(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY "timestamp", data_type) = 0 THEN NULL
              ELSE CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY "timestamp", data_type) - 1
         END AS ret
  FROM w
),
a AS (SELECT symbol, avg(ret) AS m, stddev_pop(ret) AS s FROM r GROUP BY symbol),
v AS (
  SELECT symbol,
         CASE WHEN s IS NULL OR s = 0 OR isnan((m * 252 - 0.02) / (s * sqrt(252)))
                   OR isinf((m * 252 - 0.02) / (s * sqrt(252))) THEN NULL
              ELSE round((m * 252 - 0.02) / (s * sqrt(252)), 4) END AS sharpe
  FROM a
)
SELECT s.symbol, coalesce(TRY_CAST(v.sharpe AS DECIMAL(10,4)), 0) AS sharpe
FROM symbols s LEFT JOIN v USING (symbol)
"""

DAILY_RETURNS_SQL = f"""
WITH stored AS ({STORED_BARS_SQL})
SELECT symbol, "timestamp", data_type, close,
       CASE WHEN lag(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY "timestamp", data_type) = 0 THEN NULL
            ELSE CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY "timestamp", data_type) - 1
       END AS daily_return
FROM stored
"""

LATEST_BAR_SQL = f"""
WITH stored AS ({STORED_BARS_SQL})
SELECT symbol, "timestamp", data_type, open, high, low, close, volume, vwap, number_of_trades,
       coalesce(source, 'UNKNOWN') AS source
FROM stored
WHERE "timestamp" <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, data_type) = 1
"""

AVG_CLOSE_SCREEN_SQL = f"""
WITH stored AS ({STORED_BARS_SQL})
SELECT symbol, CAST(avg(close) AS DOUBLE) AS avg_price
FROM stored WHERE {_WINDOW_30D}
GROUP BY symbol HAVING avg(close) > 100
"""

DISTINCT_SYMBOLS_SQL = "SELECT CAST(count(DISTINCT symbol) AS BIGINT) AS symbol_count FROM market_data"

COUNT_WHERE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count FROM market_data
WHERE data_type = 'STOCK'
  AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

BACKTEST_MOVING_AVERAGE_SQL = f"""
WITH stored AS ({STORED_BARS_SQL}),
bars AS (
  SELECT symbol, data_type, period, "timestamp", close, lag(close) OVER w AS previous,
         count(*) OVER k = period AND lag(close) OVER w * period > sum(close) OVER k AS held
  FROM (SELECT * FROM stored WHERE close > 0) s, (VALUES (14), (20), (50)) p(period)
  WINDOW w AS (PARTITION BY symbol, data_type, period ORDER BY "timestamp"),
         k AS (PARTITION BY symbol, data_type, period ORDER BY "timestamp" ROWS BETWEEN period PRECEDING AND 1 PRECEDING)
),
grown AS (
  SELECT *, product(CASE WHEN held THEN close::DOUBLE / previous::DOUBLE ELSE 1 END) OVER w AS growth,
         coalesce(held, false) AND NOT coalesce(lag(held) OVER w, false) AS entered
  FROM bars WINDOW w AS (PARTITION BY symbol, data_type, period ORDER BY "timestamp")
),
peaks AS (SELECT *, max(growth) OVER (PARTITION BY symbol, data_type, period ORDER BY "timestamp") AS peak FROM grown)
SELECT symbol, data_type, period, arg_max(growth, "timestamp") AS growth, max(1 - growth / peak) AS max_drawdown,
       count(*) FILTER (entered) AS entries, arg_max(close, "timestamp")::DOUBLE / arg_min(close, "timestamp")::DOUBLE AS hold_growth
FROM peaks GROUP BY ALL
"""
