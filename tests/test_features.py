import pytest

from pyspark.sql import functions as F

from barsmith.operators import features as X
from barsmith.plans import features as P
from compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_coerce_features_matches_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(P.coerce_features(spark, folder), duck(folder), P.COERCE_FEATURES_SQL)


def test_coerce_turns_missing_values_into_zero(spark):
    df = spark.createDataFrame([(1, None, "2024-01-01 00:00:01"), (2, float("nan"), "2024-01-01 00:00:02"),
                                (3, 2.5, "2024-01-01 00:00:00.5")], "id long, value double, ts string")
    df = df.selectExpr("id", "value", "timestamp(ts) AS timestamp")
    rows = {r.id: r for r in X.coerce_features(df).collect()}
    assert rows[1].value == 0.0 and rows[2].value == 0.0 and rows[3].value == 2.5
    assert rows[3].timestamp == pytest.approx(1704067200.5)
    assert {r.trade_outcome for r in rows.values()} == {1}


def test_one_hot_against_brute_force(spark, sf01):
    metrics = P.read_table(spark, sf01, "system_metrics").select("id", "metric_name", "metadata")
    wide = X.one_hot_encode(metrics)
    pdf = metrics.toPandas()
    names = sorted(pdf.metric_name.dropna().unique())
    added = [x for x in wide.columns if x.startswith("metric_name_")]
    assert len({x.lower() for x in added}) == len(added) == len(names) + pdf.metric_name.isna().any()
    got = wide.toPandas().set_index("id").sort_index()
    want = pdf.set_index("id").sort_index()
    for n, column in zip(names, added):
        assert column.startswith(f"metric_name_{n}")
        assert (got[column] == (want.metric_name == n).astype(int)).all()
    assert "metric_name" not in wide.columns and "metadata" not in wide.columns


def test_one_hot_of_colliding_and_missing_values_can_be_stored(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "cpu"), (2, "CPU"), (3, None), (4, "None")], "id int, m string")
    X.one_hot_encode(rows).write.parquet(f"{tmp_dir}/wide")
    stored = spark.read.parquet(f"{tmp_dir}/wide").orderBy("id")
    assert stored.columns == ["id", "m_CPU", "m_None", "m_cpu_2", "m_None_2"]
    assert [tuple(r)[1:] for r in stored.collect()] == [(0, 0, 1, 0), (1, 0, 0, 0), (0, 0, 0, 1), (0, 1, 0, 0)]


def test_one_hot_refuses_wide_vocabularies(spark, sf01):
    with pytest.raises(ValueError):
        X.one_hot_encode(P.read_table(spark, sf01, "system_metrics").select("id", "metadata"), max_values=3)


def test_sentiment_ranges_and_lexicon(spark, sf01):
    scores = P.score_sentiment(spark, sf01).collect()
    assert scores
    assert all(-1 <= r.polarity <= 1 and 0 <= r.subjectivity <= 1 for r in scores)
    texts = spark.createDataFrame([(1, "Shares SURGES after record quarter"), (2, "lawsuit and probe"), (3, "nothing here"),
                                   (4, None)], "k int, title string")
    got = {r.k: r for r in X.score_sentiment(texts, X.lexicon_table(spark), "title", ["k"]).collect()}
    assert got[1].polarity > 0 and got[2].polarity < 0
    assert (got[3].polarity, got[3].subjectivity) == (0.0, 0.0) and got[4].polarity == 0.0


def test_prepare_features_stores_narrow_and_returns_wide(spark, sf01, tmp_dir):
    wide = P.prepare_features(spark, sf01, out_dir=tmp_dir)
    narrow = spark.read.parquet(f"{tmp_dir}/features")
    assert wide.count() == narrow.count() > 0
    assert narrow.columns == ["symbol", "timestamp", "value", "trade_outcome"]
    stored, kept = ({(r[0], r[1]) for r in df.collect()} for df in (narrow.select("timestamp", "value"), wide.select("timestamp", "close")))
    assert stored == kept
    assert any(x.startswith("data_type_") for x in wide.columns) and "data_type" not in wide.columns


def test_combine_history_tags(spark, sf01):
    history = P.combine_history(spark, sf01)
    tags = {(r.source, r.tag) for r in history.select("source", "tag").distinct().collect()}
    assert tags == {("details", "FILING"), ("quote", "QUOTE")}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_store_features_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(P.store_features(spark, tables), duck(tables), P.STORE_FEATURES_SQL)


def test_feature_rows_defaults(spark):
    requested = spark.createDataFrame([("AAA",), ("BBB",), ("BBB",), (None,)], "symbol string")
    features = spark.createDataFrame(
        [("AAA", 10.0, None), ("AAA", None, 2.5), ("ZZZ", 1.0, 1.0)], "symbol string, timestamp double, value double")
    got = sorted(tuple(r) for r in X.feature_rows(requested, features).collect())
    assert got == [("AAA", 0.0, 2.5, 1), ("AAA", 10.0, 0.0, 1), ("BBB", 0.0, 0.0, 1)]
    nothing = features.limit(0)
    assert sorted(tuple(r) for r in X.feature_rows(requested, nothing).collect()) == [
        ("AAA", 0.0, 0.0, 1), ("BBB", 0.0, 0.0, 1)]


def test_long_encoding_takes_any_number_of_values(spark):
    many = spark.range(100_000).select("id", F.concat(F.lit("v"), F.col("id")).alias("name"), F.when(F.col("id") > 9, "late").alias("_value"))
    indicators, features = X.encode_long(many)
    assert features.count() == 100_002 and indicators.count() == 200_000
    back = indicators.join(features, "feature").groupBy("id").pivot("column", ["name", "_value"]).agg(F.first("value"))
    assert back.exceptAll(many).count() == 0 and many.exceptAll(back).count() == 0
