"""The training table of trades against a plain search through all rows."""

import datetime as dt

import pytest

from barsmith.operators import ingest, positions
from barsmith.operators.indicators import technical_indicators
from barsmith.operators.training_set import trade_training_set
from barsmith.plans import positions as P
from barsmith.sources.tables import read_tables
from compare import _close, _norm

NAMES = ("ma_20", "rsi_14", "ema_12", "ema_26")


def clean(symbol):
    return symbol.strip(" ").upper() if symbol is not None else None


def plain_row(trade, bars, reports, news, trips):
    symbol, at = clean(trade.symbol), trade.created_at
    own = sorted((b for b in bars.get(symbol, []) if b.timestamp + dt.timedelta(days=1) <= at), key=lambda b: (b.data_type, b.symbol))
    bar = max(own, key=lambda b: b.timestamp, default=None)
    report = max((r for r in reports.get(symbol, []) if r.report_date < at.date()), key=lambda r: (r.report_date, r.response_id), default=None)
    recent = sum(at - dt.timedelta(days=7) <= n.timestamp < at for n in news.get(symbol, []) if n.timestamp)
    profits = [t.profit for t in trips if t.open_trade_id == trade.id]
    return (trade.id, *[bar and bar[name] for name in NAMES], report and report.sector, report and report.market_cap, recent,
            int(sum(profits) > 0) if profits else None)


def by_symbol(df):
    found = {}
    for row in df.collect():
        found.setdefault(clean(row.symbol), []).append(row)
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_training_set_equals_a_plain_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    trades, bars, vendor = read_tables(spark, folder, "trades", "market_data", "vendor_responses")
    sources = [by_symbol(df) for df in (technical_indicators(bars), ingest.fundamentals(vendor), ingest.news_items(vendor))]
    trips = positions.match_round_trips(trades).collect()
    want = {t.id: plain_row(t, *sources, trips) for t in trades.collect()}
    found = {r.trade_id: tuple(r) for r in P.trade_training_set(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert all(_close(tuple(map(_norm, found[key])), tuple(map(_norm, want[key]))) for key in want)
    assert any(row[1] is not None for row in found.values())


def test_bounds_of_what_is_known(spark):
    at = dt.datetime(2024, 5, 10, 12)

    def ago(**past):
        return at - dt.timedelta(**past)

    trades = spark.createDataFrame([(1, " abc", at), (2, "NONE", at)], "id long, symbol string, created_at timestamp")
    values = ", ".join(f"{name} double" for name in NAMES)
    bars = spark.createDataFrame([("ABC", "STOCK", ago(days=1), 1.0, 1.0, 1.0, 1.0), ("abc", "CRYPTO", ago(days=1), 2.0, None, 2.0, 2.0),
                                  ("ABC", "STOCK", ago(hours=23), 3.0, 3.0, 3.0, 3.0)], f"symbol string, data_type string, timestamp timestamp, {values}")
    reports = spark.createDataFrame([(1, "ABC", at.date(), "today", 1.0), (2, "ABC", ago(days=1).date(), "older", 2.0), (3, "ABC", ago(days=1).date(), "old", None)],
                                    "response_id long, symbol string, report_date date, sector string, market_cap double")
    news = spark.createDataFrame([("ABC", ago(days=7)), ("ABC", ago(days=7, seconds=1)), ("ABC", at), ("ABC", ago(seconds=1)), ("ABC", None)],
                                 "symbol string, timestamp timestamp")
    trips = spark.createDataFrame([(1, 2.0), (1, -3.0)], "open_trade_id long, profit double")
    rows = {r.trade_id: tuple(r[1:]) for r in trade_training_set(trades, bars, reports, news, trips).collect()}
    assert rows == {1: (2.0, None, 2.0, 2.0, "old", None, 2, 0), 2: (None,) * 6 + (0, None)}
