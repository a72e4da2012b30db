import pytest
from pyspark.sql import functions as F

from barsmith.operators import quality as Q
from barsmith.plans import quality as P
from compare import assert_same, duck

CASES = [
    (P.check_bar_constraints, P.CHECK_BAR_CONSTRAINTS_SQL),
    (P.validate_bars, P.VALIDATE_BARS_SQL),
    (P.admit_bars, P.ADMIT_BARS_SQL),
    (P.check_trade_constraints, P.CHECK_TRADE_CONSTRAINTS_SQL),
    (P.check_unique_keys, P.CHECK_UNIQUE_KEYS_SQL),
    (P.check_foreign_keys, P.CHECK_FOREIGN_KEYS_SQL),
    (P.integrity_report, P.INTEGRITY_REPORT_SQL),
    (P.validate_strict, P.VALIDATE_STRICT_SQL),
    (P.find_data_gaps, P.FIND_DATA_GAPS_SQL),
    (P.curate_market_data, P.CURATE_MARKET_DATA_SQL),
    (P.data_coverage, P.DATA_COVERAGE_SQL),
    (P.curate_trading_tables, P.CURATE_TRADING_TABLES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_quality_jobs_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_quality_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, allow_empty=True)


def test_strict_rules_on_built_vectors(spark):
    import datetime as dt
    from decimal import Decimal as D

    base = dict(id=0, symbol="AAPL", timestamp=dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc),
                open=D("150"), high=D("155"), low=D("149"), close=D("152"), volume=1000000)
    variants = [
        ({}, []),
        ({"high": D("148")}, ["ohlc_order"]),
        ({"close": D("-1")}, ["ohlc_order", "price_positive"]),
        ({"open": D("1000000"), "high": D("1000000")}, ["price_limit"]),
        ({"volume": -100}, ["volume_positive"]),
        ({"volume": 0}, ["volume_positive"]),
        ({"symbol": ""}, ["symbol_format"]),
        ({"symbol": "A" * 21}, ["symbol_format"]),
        ({"timestamp": dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)}, ["not_future"]),
    ]
    rows = []
    for i, (change, _) in enumerate(variants):
        r = dict(base, **change)
        r["id"] = i
        rows.append(r)
    schema = "id long, symbol string, timestamp timestamp, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume long"
    df = spark.createDataFrame(rows, schema)
    got = {r["id"]: r["violations"] for r in Q.validate_strict(df).collect()}
    for i, (_, want) in enumerate(variants):
        assert got[i] == want, (i, got[i], want)


def test_curated_rows_are_conserved(spark, sf01):
    from barsmith.sources.tables import read_table

    bars = read_table(spark, sf01, "market_data")
    curated = Q.curate_bars(bars, read_table(spark, sf01, "symbols"))
    counts = curated.agg(
        F.count_if(~F.col("duplicate") & F.col("accepted")).alias("a"),
        F.count_if(~F.col("duplicate") & ~F.col("accepted")).alias("r"),
        F.count_if(F.col("duplicate")).alias("d"),
    ).first()
    assert counts.a + counts.r + counts.d == bars.count()
    assert counts.a > 0 and counts.r > 0 and counts.d > 0


def test_stored_curation_conserves_rows(spark, odd, tmp_dir):
    from barsmith.sources.tables import read_table

    bars = read_table(spark, odd, "market_data")
    curated = Q.curate_bars(bars, read_table(spark, odd, "symbols"))
    parts = P.write_curated(curated, f"{tmp_dir}/bars")
    stored = spark.read.parquet(f"{tmp_dir}/bars")
    assert stored.count() == bars.count()
    by_outcome = {r["outcome"]: (r["n"], r["dated"]) for r in stored.groupBy("outcome").agg(
        F.count("*").alias("n"), F.count("bar_date").alias("dated")).collect()}
    accepted, dated = by_outcome["accepted"]
    assert accepted == dated, "every accepted bar sits in its day folder"
    assert all(d == 0 for k, (_, d) in by_outcome.items() if k != "accepted")
    assert spark.read.parquet(parts["accepted"]).count() == accepted


def test_coverage_agrees_with_gaps(spark, sf01):
    gaps = {r.symbol: r["count"] for r in P.find_data_gaps(spark, sf01).groupBy("symbol").count().collect()}
    for r in P.data_coverage(spark, sf01).collect():
        assert r.missing_days == gaps.get(r.symbol, 0)
        assert r.present_days + r.missing_days == r.expected_days


def test_coverage_on_built_rows(spark):
    import datetime as dt

    def bar(symbol, day, close=1.0):
        return (symbol, dt.datetime(2024, 6, day, 15, tzinfo=dt.timezone.utc), close)

    # 2024-06-01 and 06-02 are a weekend; 06-03 to 06-07 are weekdays.
    bars = spark.createDataFrame(
        [bar("WKND", 1), bar("WKND", 2), bar("COIN", 1), bar("COIN", 4), bar("STK", 3), bar("STK", 5, None),
         bar("STK", 7), bar("STK", 7)],
        "symbol string, timestamp timestamp, close double")
    symbols = spark.createDataFrame([("COIN", "CRYPTO"), ("STK", "STOCK")], "symbol string, type string")
    got = {r.symbol: (r.expected_days, r.present_days, r.missing_days, r.coverage)
           for r in Q.data_coverage(bars, symbols).collect()}
    assert got == {"WKND": (0, 0, 0, None), "COIN": (4, 2, 2, 0.5), "STK": (5, 2, 3, 0.4)}


def test_integrity_report_can_fail_the_job(spark, sf01):
    with pytest.raises(ValueError, match="high_below_low="):
        P.integrity_report(spark, sf01, fail=True)
