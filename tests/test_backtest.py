import pytest
from pyspark.sql import functions as F

from barsmith.plans import backtest as P
from barsmith.sources.tables import read_table
from compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_load_market_data_from_store(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(P.load_market_data(spark, folder), duck(folder), P.LOAD_MARKET_DATA_SQL, allow_empty=tables == "odd")


def test_load_market_data_is_oldest_first(spark, sf01):
    rows = P.load_market_data(spark, sf01).collect()
    assert [(r.timestamp, r.data_type) for r in rows] == sorted((r.timestamp, r.data_type) for r in rows)


def test_load_market_data_from_vendor_and_store(spark, sf01, tmp_dir):
    fetched = P.I.vendor_bars(P.read_table(spark, sf01, "vendor_responses"), P.read_table(spark, sf01, "symbols"))
    symbol = fetched.orderBy("symbol").first().symbol
    vendor_rows = P.load_market_data(spark, sf01, symbol=symbol, source="vendor", store=True, out_dir=tmp_dir)
    got = vendor_rows.count()
    assert got == fetched.where(F.col("symbol") == symbol).where("timestamp <= '2024-12-31'").count()
    stored = spark.read.parquet(f"{tmp_dir}/bars")
    assert stored.count() == got
    P.load_market_data(spark, sf01, symbol=symbol, source="vendor", store=True, out_dir=tmp_dir).count()
    assert spark.read.parquet(f"{tmp_dir}/bars").count() == got
    with pytest.raises(ValueError):
        P.load_market_data(spark, sf01, source="ftp")


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_backtest_dataset_matches_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(P.backtest_dataset(spark, folder), duck(folder), P.BACKTEST_DATASET_SQL)


def test_backtest_prefers_stored_bars(spark, sf01):
    data = P.backtest_dataset(spark, sf01)
    both = data.groupBy("symbol").agg(F.countDistinct("origin").alias("n")).where("n > 1")
    assert both.count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_bars_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(P.ingest_bars_batch(spark, tables), duck(tables), P.INGEST_BARS_BATCH_SQL, allow_empty=True)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_errors_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(P.ingest_bars_batch_errors(spark, tables), duck(tables), P.INGEST_BARS_BATCH_ERRORS_SQL)


def test_batch_bars_account_for_every_symbol(spark, sf01):
    vendor, symbols = read_table(spark, sf01, "vendor_responses"), read_table(spark, sf01, "symbols")
    wanted = spark.createDataFrame([("aapl ",), ("NOPE",)], "symbol string").unionByName(symbols.select("symbol"))
    bars, errors = P.batch_bars(vendor, symbols, wanted)
    passed = {r.symbol for r in bars.select("symbol").distinct().collect()}
    failed = {r.symbol: r.errors for r in errors.collect()}
    assert not passed & failed.keys()
    assert passed | failed.keys() == {r.symbol for r in wanted.selectExpr("upper(trim(symbol)) AS symbol").collect()}
    assert failed["NOPE"] == ["no_data"]
    assert all(e and set(e) <= {"price_consistency", "positive_values", "no_data"} for e in failed.values())


def test_batch_bars_refuse_bad_requests(spark, sf001):
    vendor, symbols = read_table(spark, sf001, "vendor_responses"), read_table(spark, sf001, "symbols")
    with pytest.raises(ValueError):
        P.batch_bars(vendor, symbols, symbols.select("symbol"), "2024-02-01", "2024-01-01")
    with pytest.raises(ValueError):
        P.batch_bars(vendor, symbols, spark.createDataFrame([(" ",)], "symbol string"))
