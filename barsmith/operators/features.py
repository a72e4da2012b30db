"""Model features and text scores: numeric coercion, one-hot encoding and a
lexicon-based headline sentiment.

Coercion is one projection. One-hot encoding finds each string column's
values in a single distributed ``distinct`` (the vocabulary is the only
thing that reaches the driver, and its size is checked), then adds every
indicator in one ``select``. Sentiment tokenises headlines, joins the words
to a lexicon table and averages per headline, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.ranking import with_position

c = F.col


def numeric_value(col: Column) -> Column:
    """A double, with null, NaN and non-numeric text turned into 0."""
    as_double = col.cast("string").try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))


def epoch_seconds(col: Column) -> Column:
    """Epoch seconds of a timestamp as a double (milliseconds / 1000)."""
    return F.unix_millis(col) / F.lit(1000.0)


def coerce_features(df: DataFrame, time_col: str = "timestamp", value_col: str = "value",
                    outcome: int = 1, id_col: str = "id") -> DataFrame:
    """One numeric feature row per input row: id, epoch-second time, the
    value as a double (0 when missing) and the constant outcome."""
    return df.select(
        c(id_col).alias("id"),
        epoch_seconds(c(time_col)).alias("timestamp"),
        numeric_value(c(value_col)).alias("value"),
        F.lit(outcome).cast("int").alias("trade_outcome"),
    )


FEATURE_ROW_COLUMNS = ["symbol", "timestamp", "value", "trade_outcome"]


def feature_rows(requested: DataFrame, features: DataFrame) -> DataFrame:
    """Stored feature rows (symbol, timestamp, value, trade_outcome) for
    every requested symbol: its features with an absent timestamp, value or
    outcome defaulting to 0, 0 and 1, or one row (symbol, 0, 0, 1) when the
    symbol has no features at all, so every request leaves a trace.

    The features keep their own partitioning: they are filtered by a
    semi-join with the requested symbols (a small, broadcastable side), and
    the default rows come from an anti-join of the requests with the
    distinct feature symbols, so a symbol with many rows never gathers in
    one task.
    """
    wanted = requested.select("symbol").where(c("symbol").isNotNull()).distinct()
    fields = {"timestamp": (T.DoubleType(), 0.0), "value": (T.DoubleType(), 0.0),
              "trade_outcome": (T.IntegerType(), 1)}
    cols = [c("symbol")]
    for name, (kind, default) in fields.items():
        have = c(name).cast(kind) if name in features.columns else F.lit(None).cast(kind)
        cols.append(F.coalesce(have, F.lit(default).cast(kind)).alias(name))
    present = features.join(wanted, "symbol", "left_semi").select(*cols)
    missing = wanted.join(features.select("symbol").distinct(), "symbol", "left_anti").select(
        "symbol", *[F.lit(default).cast(kind).alias(name) for name, (kind, default) in fields.items()])
    return present.unionByName(missing)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def vocabulary(df: DataFrame, columns: list[str], max_values: int = 1000) -> dict[str, list[str | None]]:
    """Distinct values of each column, sorted, null last, from one job. A
    column with more than ``max_values`` values is refused rather than
    truncated: one-hot encoding is the wrong tool for it."""
    if not columns:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(x).alias("k"), c(x).cast("string").alias("v")) for x in columns]))
    seen = df.select(pairs.alias("p")).select("p.k", "p.v").distinct()
    counts = {r["k"]: r["n"] for r in seen.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    too_many = {k: n for k, n in counts.items() if n > max_values}
    if too_many:
        raise ValueError(f"too many distinct values for a column each, use encode_long: {too_many}")
    vocab: dict[str, list[str | None]] = {x: [] for x in columns}
    for r in seen.collect():
        vocab[r["k"]].append(r["v"])
    return {k: sorted(v, key=lambda x: (x is None, x or "")) for k, v in vocab.items()}


def one_hot_encode(df: DataFrame, columns: list[str] | None = None, max_values: int = 1000) -> DataFrame:
    """Replace each string column (or the given ones) with one 0/1 column
    per distinct value, named ``<column>_<value>``; null is the value ``None``. Column names
    differ in more than case: a later one that would not gets a number."""
    columns = string_columns(df) if columns is None else columns
    vocab = vocabulary(df, columns, max_values)
    out, taken = [], {x.lower() for x in df.columns if x not in vocab}
    for name in df.columns:
        if name not in vocab:
            out.append(c(name))
            continue
        for value in vocab[name]:
            label, n = f"{name}_{value}", 1
            while label.lower() in taken:
                n += 1
                label = f"{name}_{value}_{n}"
            taken.add(label.lower())
            out.append(c(name).eqNullSafe(F.lit(value)).cast("int").alias(label))
    return df.select(*out)


def encode_long(df: DataFrame, columns: list[str] | None = None, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """String columns as sparse indicators, for any number of distinct values.

    Returns ``(indicators, features)``: a row ``id_col, feature`` for every
    column of every row, and what each feature number stands for (``feature,
    column, value``; numbers from 0 by column and value). A null is a value of its own.
    """
    columns = [x for x in string_columns(df) if x != id_col] if columns is None else columns
    pairs = F.explode(F.array(*[F.struct(F.lit(x).alias("column"), c(x).cast("string").alias("value")) for x in columns])).alias("p")
    cells = df.select(c(id_col), pairs).select(id_col, "p.*")
    features = with_position(cells.select("column", "value").distinct(), [c("column"), c("value").asc_nulls_last()], "feature", 0)
    names = features.select("feature", c("column").alias("_column"), c("value").alias("_value"))
    same = (c("column") == c("_column")) & c("value").eqNullSafe(c("_value"))
    return cells.join(names, same).select(id_col, "feature"), features


# A small finance-news lexicon of our own: word -> (polarity, subjectivity).
HEADLINE_LEXICON = {
    "beats": (0.6, 0.5), "surges": (0.7, 0.6), "rally": (0.6, 0.6), "record": (0.5, 0.4),
    "upgrade": (0.6, 0.4), "raises": (0.4, 0.3), "gains": (0.5, 0.4), "soars": (0.8, 0.7),
    "strong": (0.5, 0.6), "growth": (0.4, 0.3), "profit": (0.4, 0.3), "buyback": (0.3, 0.3),
    "launch": (0.2, 0.3), "deal": (0.2, 0.3), "merger": (0.1, 0.3), "outlook": (0.0, 0.4),
    "guidance": (0.0, 0.3), "misses": (-0.6, 0.5), "slump": (-0.7, 0.6), "slides": (-0.5, 0.5),
    "cuts": (-0.4, 0.4), "downgrade": (-0.6, 0.4), "lawsuit": (-0.6, 0.5), "recall": (-0.5, 0.4),
    "probe": (-0.4, 0.5), "falls": (-0.5, 0.4), "plunges": (-0.8, 0.7), "weak": (-0.5, 0.6),
    "loss": (-0.5, 0.4), "fraud": (-0.9, 0.7),
}


def lexicon_table(spark: SparkSession, lexicon: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    lexicon = lexicon or HEADLINE_LEXICON
    rows = [(w, p, s) for w, (p, s) in lexicon.items()]
    return spark.createDataFrame(rows, "word string, polarity double, subjectivity double")


def score_sentiment(texts: DataFrame, lexicon: DataFrame, text_col: str = "title", keys: list[str] | None = None) -> DataFrame:
    """Polarity in [-1, 1] and subjectivity in [0, 1] per text: the mean of
    its lexicon words' scores; a text without lexicon words scores 0.

    Words are lower-cased runs of letters. The lexicon is a fixed, small
    table, so it is broadcast.
    """
    keys = keys or [x for x in texts.columns if x != text_col]
    words = texts.select(*keys, F.explode_outer(F.regexp_extract_all(F.lower(c(text_col)), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    scored = words.join(F.broadcast(lexicon), "word", "left").groupBy(*keys).agg(
        F.avg("polarity").alias("polarity"), F.avg("subjectivity").alias("subjectivity")
    )
    out = texts.join(scored, keys, "left")

    def clamp(x: str, lo: float, hi: float) -> Column:
        return F.least(F.greatest(F.coalesce(c(x), F.lit(0.0)), F.lit(lo)), F.lit(hi))

    return out.select(*texts.columns, clamp("polarity", -1.0, 1.0).alias("polarity"),
                      clamp("subjectivity", 0.0, 1.0).alias("subjectivity"))
