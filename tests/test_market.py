import datetime as dt
from decimal import Decimal

import pytest

from barsmith.operators import bars as B
from barsmith.plans import market as M
from compare import assert_same, duck

CASES = [
    (M.market_stats, M.MARKET_STATS_SQL),
    (M.vwap, M.VWAP_SQL),
    (M.volatility, M.VOLATILITY_SQL),
    (M.sharpe_ratio, M.SHARPE_RATIO_SQL),
    (M.daily_returns, M.DAILY_RETURNS_SQL),
    (M.latest_bar, M.LATEST_BAR_SQL),
    (M.avg_close_screen, M.AVG_CLOSE_SCREEN_SQL),
    (M.distinct_symbols, M.DISTINCT_SYMBOLS_SQL),
    (M.count_where, M.COUNT_WHERE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_market_jobs_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_market_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, allow_empty=True)


def test_sharpe_ratio_of_steady_returns_is_zero(spark):
    start = dt.datetime(2024, 12, 10, tzinfo=dt.timezone.utc)
    closes = {"FLAT": [5, 5, 5], "PAIR": [5, 6], "ONE": [7], "TENTHS": ["10", "11", "12.1"], "MOVES": [5, 6, 5]}
    rows = [(n, symbol, start + dt.timedelta(days=n), "STOCK", Decimal(close), start)
            for symbol, series in closes.items() for n, close in enumerate(series)]
    bars = spark.createDataFrame(rows, "id long, symbol string, timestamp timestamp, data_type string, close decimal(10,4), created_at timestamp")
    symbols = spark.createDataFrame([(s,) for s in [*closes, "NONE"]], "symbol string")
    found = {r.symbol: r.sharpe for r in B.sharpe_ratio(bars, symbols).collect()}
    assert found.pop("MOVES") == Decimal("1.4363")
    assert set(found.values()) == {Decimal(0)} and len(found) == 5
