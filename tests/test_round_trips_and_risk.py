"""Matched round trips, value at risk and the moving-average backtest."""

import datetime as dt
import math
import random
from collections import deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barsmith.operators import positions as O
from barsmith.operators.indicators import backtest_moving_average
from barsmith.plans import market, positions
from compare import assert_same, duck

JOBS = [(positions.match_round_trips, positions.MATCH_ROUND_TRIPS_SQL), (positions.portfolio_value_at_risk, positions.PORTFOLIO_VALUE_AT_RISK_SQL),
        (market.backtest_moving_average, market.BACKTEST_MOVING_AVERAGE_SQL)]
BARS = "id long, symbol string, timestamp timestamp, data_type string, close decimal(10,4), created_at timestamp"
TRADES = ("id long, user_id long, strategy_id long, symbol string, side string, filled_quantity decimal(10,4), filled_price decimal(10,4), "
          "executed_at timestamp")


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), duck(folder), sql)


def test_round_trips_equal_queues_of_open_fills(spark):
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    # Equal times, equal starts of both sides and fractions of a unit occur; one strategy goes past a slice of unit numbers.
    rows = [(i, 1, s, "ABC", rng.choice(["BUY", "SELL"]), Decimal(rng.choice(["0.0001", "1", "2.5", "60000"] if s else ["1", "2"])),
             Decimal(rng.randrange(1, 9)), start + dt.timedelta(days=rng.randrange(200))) for i in range(600) for s in [i % 2]]
    want, waiting = {}, {}
    for number, _, strategy, _, side, units, price, at in sorted(rows, key=lambda r: (r[7], r[0])):
        queue = waiting.setdefault(strategy, deque())
        while units and queue and queue[0][0] != side:
            other = queue[0]
            n = min(units, other[2])
            profit = n * (other[3] - price if side == "BUY" else price - other[3])
            want[other[1], number] = (n, profit, int(profit > 0))
            units, other[2] = units - n, other[2] - n
            if not other[2]:
                queue.popleft()
        if units:
            queue.append([side, number, units, price])
    found = O.match_round_trips(spark.createDataFrame(rows, TRADES)).collect()
    assert len(found) == len(want)
    assert {(r.open_trade_id, r.close_trade_id): (r.quantity, r.profit, r.trade_outcome) for r in found} == want


def test_risk_of_short_and_unpriced_positions(spark):
    def day(n):
        return dt.datetime(2024, 12, 31) - dt.timedelta(days=n)

    # The price doubles and halves by turns, each day for 40 days.
    bars = spark.createDataFrame([(n, "ABC", day(n), "STOCK", Decimal(10 if n % 2 else 20), day(n)) for n in range(40)], BARS)
    trades = spark.createDataFrame(
        [(1, 1, 1, "abc", "BUY", Decimal(3), Decimal(1), day(2)), (2, 2, 1, "ABC", "SELL", Decimal(3), Decimal(1), day(2)),
         (3, 3, 1, "NONE", "BUY", Decimal(3), Decimal(1), day(2)), (4, 4, 1, "ABC", "BUY", Decimal(3), Decimal(1), day(-1))], TRADES)
    rows = {r.user_id: (float(r.exposure), r.value_at_risk) for r in O.portfolio_value_at_risk(trades, bars).collect()}
    assert rows == {1: (60, 30), 2: (60, 60), 3: (0, 0)}


def plain_backtest(closes, period):
    growth, peak, fall, entries, before = 1.0, 1.0, 0.0, 0, False
    for i in range(1, len(closes)):
        held = i >= period and closes[i - 1] * period > sum(closes[i - period: i])
        entries += held and not before
        growth *= closes[i] / closes[i - 1] if held else 1
        peak, before = max(peak, growth), held
        fall = max(fall, 1 - growth / peak)
    return growth, fall, entries, closes[-1] / closes[0]


def test_backtest_of_long_series_equals_a_plain_loop(spark):
    rng, start = random.Random(8), dt.datetime(2018, 1, 1)
    walk = [100]
    for _ in range(1_700):
        walk.append(max(5, walk[-1] + rng.randrange(-4, 5)))
    series = {"WALK": walk, "FALL": list(range(1_100, 500, -1)), "FLAT": [3] * 60, "ONE": [4], "EDGE": walk[:513]}
    rows = [(n, symbol, start + dt.timedelta(days=i), "STOCK", Decimal(close), start)
            for n, (symbol, closes) in enumerate(series.items()) for i, close in enumerate(closes)]
    rows.append((99, "WALK", start - dt.timedelta(days=1), "STOCK", Decimal(0), start))
    bars = spark.createDataFrame(rows, BARS)
    found = {(r.symbol, r.period): tuple(r[3:]) for r in backtest_moving_average(bars).collect()}
    want = {(symbol, n): plain_backtest(closes, n) for symbol, closes in series.items() for n in (14, 20, 50)}
    assert found.keys() == want.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for key in want for a, b in zip(found[key], want[key]))
    scaled = backtest_moving_average(bars.withColumn("close", (F.col("close") * 2).cast("decimal(10,4)"))).collect()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for r in scaled for a, b in zip(r[3:], found[r.symbol, r.period]))
