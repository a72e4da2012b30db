"""Missing bars filled from vendor responses, and the report on fetched series."""

import datetime as dt
import json

import pytest

from barsmith.operators import ingest as I


def test_series_report_on_built_rows(spark):
    # Made-up vendor responses for the test.
    full = {"open": None, "high": 1, "low": 1, "close": 1, "volume": 1}
    bodies = ["[]", None, "[{", json.dumps([full, {"open": 2, "close": 1}]), json.dumps([{"Open": 1, "high": 1}]), json.dumps(full)]
    vendor = spark.createDataFrame([(n, "aggs", "A", 200, b) for n, b in enumerate(bodies)],
                                   "id long, endpoint string, symbol string, status_code int, body string")
    found = {r.response_id: tuple(r[2:]) for r in I.series_report(vendor).collect()}
    empty = (0, [], [], False)
    assert found == {0: empty, 1: empty, 2: empty, 3: (2, [], ["high", "low", "volume"], True),
                     4: (1, ["open", "low", "close", "volume"], [], False), 5: empty}


def test_requests_join_over_weekends_only_where_expected(spark):
    days = [dt.date(2024, 3, n) for n in (7, 8, 11, 13)]  # Thursday, Friday, Monday, Wednesday
    gaps = spark.createDataFrame([(s, d) for s in ("STK", "COIN") for d in days], "symbol string, missing_date date")
    symbols = spark.createDataFrame([("STK", "STOCK"), ("COIN", "CRYPTO")], "symbol string, type string")
    found = {(r.symbol, r.range_from.day, r.range_to.day) for r in I.request_ranges(gaps, symbols).collect()}
    assert found == {("STK", 7, 11), ("STK", 13, 13), ("COIN", 7, 8), ("COIN", 11, 11), ("COIN", 13, 13)}
