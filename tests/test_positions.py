"""Execution costs, equity curves and technical indicators."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from barsmith.operators import trading as T
from barsmith.operators.indicators import analysis_rows, technical_indicators
from barsmith.plans import trading as P
from barsmith.sources.tables import read_table
from compare import assert_same, duck

JOBS = [(P.execution_slippage, P.EXECUTION_SLIPPAGE_SQL), (P.strategy_equity_curve, P.STRATEGY_EQUITY_CURVE_SQL)]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), duck(folder), sql)


def test_short_and_unpriced_positions(spark):
    def day(n):
        return dt.datetime(2024, 12, n, 12)

    trades = spark.createDataFrame(
        [(1, 7, " abc", "sell", Decimal(10), Decimal(5), Decimal(1), day(28)), (2, 7, "XYZ", "BUY", Decimal(2), Decimal(3), Decimal(0), day(30)),
         (3, 7, "ABC", "BUY", Decimal(10), Decimal(4), Decimal(1), day(31)), (4, 7, "ABC", "HOLD", Decimal(10), Decimal(4), Decimal(1), day(27))],
        "id long, strategy_id long, symbol string, side string, filled_quantity decimal(10,4), filled_price decimal(10,4), "
        "commission decimal(10,4), executed_at timestamp")
    bars = spark.createDataFrame([(1, "ABC", day(1), "STOCK", Decimal(6), day(2)), (2, "abc ", day(29), "STOCK", Decimal(7), day(29))],
                                 "id long, symbol string, timestamp timestamp, data_type string, close decimal(10,4), created_at timestamp")
    rows = {r.day.day: tuple(map(float, r[2:])) for r in T.strategy_equity_curve(trades, bars).collect()}
    assert rows == {28: (49, -60, -11, 0), 29: (49, -70, -21, 0), 30: (43, -70, -27, 1), 31: (2, 0, 2, 1)}


def plain_indicators(closes):
    """One series, bar by bar."""
    out, ema = [], {}
    for i, close in enumerate(closes):
        for n in (12, 26):
            ema[n] = close if i == 0 else ema[n] + 2 / (n + 1) * (close - ema[n])
        means = [sum(closes[i - n + 1: i + 1]) / n if i + 1 >= n else None for n in (14, 20, 50)]
        moves = [b - a for a, b in zip(closes[i - 14: i], closes[i - 13: i + 1])] if i >= 14 else []
        total = sum(map(abs, moves))
        out.append([*means, 100 * sum(m for m in moves if m > 0) / total if total else None, ema[12], ema[26]])
    return out


def _same(found, want):
    return all(a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)) for a, b in zip(found, want))


def test_indicators_equal_a_plain_loop(spark, sf001):
    rng, start = random.Random(5), dt.datetime(2019, 1, 1)
    series = {("LONG", "STOCK"): [rng.choice([50, 51, 80, 1000]) + i % 7 for i in range(1_700)], ("FLAT", "STOCK"): [3] * 30,
              ("LONG", "CRYPTO"): [rng.randrange(1, 99) for _ in range(513)], ("ONE", "FOREX"): [4]}
    rows = [(n, *key, start + dt.timedelta(days=i), Decimal(close), start) for n, key in enumerate(series) for i, close in enumerate(series[key])]
    rng.shuffle(rows)
    bars = spark.createDataFrame(rows, "id long, symbol string, data_type string, timestamp timestamp, close decimal(10,4), created_at timestamp")
    found = technical_indicators(bars).collect()
    assert len(found) == len(rows)
    want = {key: plain_indicators(closes) for key, closes in series.items()}
    assert all(_same(r[3:], want[r.symbol, r.data_type][(r.timestamp - start).days]) for r in found)

    stored = technical_indicators(read_table(spark, sf001, "market_data"))
    assert stored.count() == stored.select("symbol", "data_type", "timestamp").distinct().count() > 0
    written = analysis_rows(technical_indicators(bars.where("symbol = 'ONE'"))).collect()
    assert [(r.indicator_type, r.timeframe, r.value) for r in written] == [("MACD", "1d", 0.0)]
