"""Data-quality rules over bars, trades and users.

Parquet carries no constraints, so each table rule is a Column expression.
Row checks return the names of the failed rules as an array, in a fixed
order; a comparison with a null passes a table CHECK (as in SQL) but fails
the stricter series validators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import is_bad_number, timestamp_text, ts_lit, violation_list
from barsmith.functions.keys import with_kept_id
from barsmith.functions.joins import with_scalars
from barsmith.schemas import ASSET_TYPES, BAR_KEY, DEFAULT_AS_OF, ORDER_TYPES, SIDES, TRADE_STATUSES

c = F.col


def _fails(cond: Column) -> Column:
    """A CHECK fails only when its expression is false; unknown passes."""
    return F.coalesce(~cond, F.lit(False))


def _not_true(cond: Column) -> Column:
    """A strict rule fails unless its expression is true."""
    return ~F.coalesce(cond, F.lit(False))


def bar_constraint_checks() -> list[tuple[str, Column]]:
    prices = (
        (c("high") >= c("low")) & (c("high") >= c("open")) & (c("high") >= c("close"))
        & (c("low") <= c("open")) & (c("low") <= c("close"))
    )
    required = ["symbol", "timestamp", "data_type", "open", "high", "low", "close", "volume"]
    any_null = F.lit(False)
    for name in required:
        any_null = any_null | c(name).isNull()
    return [
        ("chk_prices", _fails(prices)),
        ("chk_volume", _fails(c("volume") >= 0)),
        ("not_null", any_null),
        ("data_type", _fails(c("data_type").isin(*ASSET_TYPES))),
        ("symbol_length", _fails(F.length("symbol") <= 20)),
        ("source_length", _fails(F.length("source") <= 20)),
    ]


def check_bar_constraints(bars: DataFrame) -> DataFrame:
    """Per bar row: the table constraints it breaks, and whether it is valid."""
    return (
        bars.select("id", violation_list(bar_constraint_checks()).alias("violations"))
        .select("id", (F.size("violations") == 0).alias("valid"), "violations")
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Pass or fail per symbol series: price consistency and positive values
    over every row; a null or NaN fails its rule."""
    def ordered(x: str) -> Column:
        return (c("low") <= c(x)) & (c(x) <= c("high"))

    price_ok = F.coalesce(ordered("open") & ordered("close"), F.lit(False))
    for name in ("open", "high", "low", "close"):
        price_ok = price_ok & ~is_bad_number(c(name).cast("double"))
    positive_ok = F.coalesce((c("volume") >= 0) & (c("vwap") > 0), F.lit(False))
    positive_ok = positive_ok & ~is_bad_number(c("vwap").cast("double"))
    per_symbol = bars.groupBy("symbol").agg(
        F.bool_and(price_ok).alias("_price"),
        F.bool_and(positive_ok).alias("_positive"),
        F.count(F.lit(1)).alias("row_count"),
    )
    errors = violation_list([("price_consistency", ~c("_price")), ("positive_values", ~c("_positive"))])
    return per_symbol.select(
        "symbol", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), "row_count"
    )


def known_symbols(symbols: DataFrame) -> DataFrame:
    """Distinct listed symbol texts with a marker column."""
    return symbols.select("symbol").where(c("symbol").isNotNull()).distinct().withColumn("_known", F.lit(True))


def admit_bars(bars: DataFrame, symbols: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the store admits each bar: the symbol must be listed, then the
    bar must not be in the future. Only the first failing check is given."""
    joined = bars.select("id", "symbol", "timestamp").join(known_symbols(symbols), "symbol", "left")
    reason = (
        F.when(c("_known").isNull(), F.lit("unknown_symbol"))
        .when(c("timestamp") > ts_lit(as_of), F.lit("future_timestamp"))
    )
    return joined.select("id", reason.isNull().alias("admitted"), reason.alias("reason"))


def trade_violations() -> Column:
    """Names of the trade-table constraints that a trades row breaks."""
    return violation_list([
        ("chk_quantity", _fails(c("quantity") > 0)),
        ("chk_price", _fails(c("price") > 0)),
        ("chk_filled", _fails(c("filled_quantity") <= c("quantity"))),
        ("order_type", _fails(c("order_type").isin(*ORDER_TYPES))),
        ("side", _fails(c("side").isin(*SIDES))),
        ("asset_type", _fails(c("asset_type").isin(*ASSET_TYPES))),
        ("status", _fails(c("status").isin(*TRADE_STATUSES))),
    ])


def check_trade_constraints(trades: DataFrame) -> DataFrame:
    v = trade_violations()
    return trades.select("id", (F.size(v) == 0).alias("valid"), v.alias("violations"))


def repeated_keys(df: DataFrame, table_name: str, key_exprs: dict[str, Column], key_text: Column) -> DataFrame:
    """Rows repeating a unique key taken by an earlier row (by created_at,
    then id). Keys with a null part never collide."""
    keyed = df.select("id", "created_at", key_text.alias("key_text"), *[e.alias(k) for k, e in key_exprs.items()])
    marked = with_kept_id(keyed, list(key_exprs), ["created_at", "id"])
    has_key = F.lit(True)
    for k in key_exprs:
        has_key = has_key & c(k).isNotNull()
    return marked.where(has_key & (c("id") != c("kept_id"))).select(
        F.lit(table_name).alias("table_name"), "id", "kept_id", "key_text"
    )


def check_unique_keys(users: DataFrame, bars: DataFrame) -> DataFrame:
    """Repeats of users.username (trimmed, case ignored) and of the bar
    natural key (exact)."""
    user_repeats = repeated_keys(users, "users", {"_u": F.lower(F.trim(c("username")))}, c("username"))
    bar_text = F.concat_ws("|", c("symbol"), timestamp_text(c("timestamp")), c("data_type"))
    bar_repeats = repeated_keys(bars, "market_data", {f"_{k}": c(k) for k in BAR_KEY}, bar_text)
    return user_repeats.unionByName(bar_repeats)


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parents = parent.select(c(parent_key).alias(column)).where(c(column).isNotNull()).distinct()
    return (
        child.select("id", column).where(c(column).isNotNull())
        .join(parents, column, "left_anti")
        .select(
            F.lit(child_table).alias("child_table"), c("id").alias("child_id"),
            F.lit(column).alias("column_name"), c(column).cast("bigint").alias("missing_value"),
        )
    )


def check_foreign_keys(strategies: DataFrame, users: DataFrame, trades: DataFrame) -> DataFrame:
    return (
        orphans(strategies, "strategies", "user_id", users)
        .unionByName(orphans(trades, "trades", "strategy_id", strategies))
        .unionByName(orphans(trades, "trades", "user_id", users))
    )


def integrity_report(trades: DataFrame, users: DataFrame, bars: DataFrame) -> DataFrame:
    """Four integrity checks, one row each, with their violation counts."""
    orphaned = (
        trades.select("user_id").join(users.select(c("id").alias("user_id")).distinct(), "user_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphaned_trades"))
    )
    bar_counts = bars.agg(
        F.count_if(c("high") < c("low")).alias("high_below_low"),
        F.count_if(c("close") > c("high")).alias("close_above_high"),
        F.count_if(c("close") < c("low")).alias("close_below_low"),
    )
    wide = with_scalars(orphaned, bar_counts)
    long = wide.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("check_name"), c(name).cast("bigint").alias("violation_count"))
                for name in ("orphaned_trades", "high_below_low", "close_above_high", "close_below_low")
            ])
        ).alias("r")
    ).select("r.*")
    return long.withColumn("passed", c("violation_count") == 0)


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Fail the job when any integrity check counted a violation."""
    failed = report.where(~c("passed")).select("check_name", "violation_count").collect()
    if failed:
        raise ValueError("integrity checks failed: " + ", ".join(f"{r[0]}={r[1]}" for r in failed))
    return report


def validate_strict(bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The strict bar rules; a null price or volume fails its rule."""
    def within(x: str) -> Column:
        return (c("low") <= c(x)) & (c(x) <= c("high"))

    prices = ["open", "high", "low", "close"]
    positive = F.lit(True)
    limit = F.lit(True)
    for p in prices:
        positive = positive & (c(p) > 0)
        limit = limit & (c(p) < 1_000_000)
    checks = [
        ("ohlc_order", _not_true(within("open") & within("close") & (c("low") <= c("high")))),
        ("price_positive", _not_true(positive)),
        ("price_limit", _not_true(limit)),
        ("volume_positive", _not_true(c("volume") > 0)),
        ("symbol_format", _not_true((F.length("symbol") > 0) & (F.length("symbol") <= 20))),
        ("not_future", _not_true(c("timestamp") <= ts_lit(as_of))),
    ]
    v = violation_list(checks)
    return bars.select("id", (F.size(v) == 0).alias("valid"), v.alias("violations"))


def _trading_calendar(bars: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per symbol of the bar table: its span of bar dates, the expected days
    inside it (every day for crypto, Monday to Friday otherwise, also for an
    unlisted symbol) and the days that have a bar with a close. The
    calendar per symbol is bounded by its date span, not by its rows."""
    days = bars.select("symbol", F.to_date("timestamp").alias("day"), "close")
    spans = days.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    types = symbols.select("symbol", c("type").alias("_type")).where(c("symbol").isNotNull()).dropDuplicates(["symbol"])
    calendar = (
        spans.join(types, "symbol", "left")
        .select("symbol", "_type", F.explode(F.sequence("first", "last")).alias("day"))
        .where((F.coalesce(c("_type"), F.lit("")) == "CRYPTO") | F.dayofweek("day").between(2, 6))
        .select("symbol", "day")
    )
    valued = days.where(c("close").isNotNull()).select("symbol", "day").distinct()
    return spans, calendar, valued


def find_data_gaps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each expected daily bar that is missing or lacks a close, between a
    symbol's first and last bar."""
    _, calendar, valued = _trading_calendar(bars, symbols)
    return calendar.join(valued, ["symbol", "day"], "left_anti").select("symbol", c("day").alias("missing_date"))


def data_coverage(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per symbol: first and last bar date, expected days between them, days
    with a valued bar, missing days, and coverage (present / expected; null
    when no day is expected, as for a weekday symbol seen only on a
    weekend). The summary of ``find_data_gaps``, one row per symbol."""
    spans, calendar, valued = _trading_calendar(bars, symbols)
    counts = (
        calendar.join(valued.withColumn("_has", F.lit(1)), ["symbol", "day"], "left")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("_expected"), F.count("_has").alias("_present"))
    )
    expected = F.coalesce(c("_expected"), F.lit(0)).cast("bigint")
    present = F.coalesce(c("_present"), F.lit(0)).cast("bigint")
    return spans.join(counts, "symbol", "left").select(
        "symbol", c("first").alias("first_date"), c("last").alias("last_date"),
        expected.alias("expected_days"), present.alias("present_days"), (expected - present).alias("missing_days"),
        F.try_divide(present.cast("double"), expected.cast("double")).alias("coverage"),
    )


CURATE_RULES = ["high_low", "open_range", "close_range", "volume", "unknown_symbol", "future", "type_mismatch"]


def curate_bars(bars: DataFrame, symbols: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Normalise symbols and sources, keep one row per natural key (earliest
    created_at, then smallest id) and check the kept rows.

    Returns every input row with ``duplicate`` (true when another copy of its
    key was kept), ``accepted`` and the ordered ``reasons``.
    """
    norm = bars.withColumn("symbol", F.upper(F.trim("symbol"))).withColumn("source", F.upper("source"))
    marked = with_kept_id(norm, BAR_KEY, ["created_at", "id"])
    listed = symbols.select("symbol", c("type").alias("_type")).where(c("symbol").isNotNull()).dropDuplicates(["symbol"])
    listed = listed.withColumn("_known", F.lit(True))
    joined = marked.join(listed, "symbol", "left")
    checks = [
        ("high_low", _fails(c("high") >= c("low"))),
        ("open_range", _fails((c("open") >= c("low")) & (c("open") <= c("high")))),
        ("close_range", _fails((c("close") >= c("low")) & (c("close") <= c("high")))),
        ("volume", _fails(c("volume") >= 0)),
        ("unknown_symbol", c("_known").isNull()),
        ("future", _fails(c("timestamp") <= ts_lit(as_of))),
        ("type_mismatch", c("_type").isNotNull() & (c("data_type") != c("_type"))),
    ]
    reasons = violation_list(checks)
    return joined.select(
        *bars.columns,
        (c("id") != c("kept_id")).alias("duplicate"),
        (F.size(reasons) == 0).alias("accepted"),
        reasons.alias("reasons"),
    )


def curate_trading_tables(users: DataFrame, strategies: DataFrame, trades: DataFrame) -> dict[str, DataFrame]:
    """The three tables judged as one consistent set: every row with
    ``owner_id`` and ``reasons``, empty where it is accepted.

    Accounts whose usernames differ only in case or outer spaces are one: the
    oldest stays, and what the others own passes to it. ``owner_id`` is the
    staying account, null where the stored one is unknown. A trade needs an
    accepted strategy, but not the strategy's own user.
    """
    named = users.withColumn("_name", F.lower(F.trim("username")))
    accounts = with_kept_id(named, ["_name"], ["created_at", "id"]).drop("_name").withColumnRenamed("kept_id", "owner_id")
    owners = accounts.select(c("id").alias("user_id"), "owner_id")

    def judged(df: DataFrame, checks: list[tuple[str, Column]], *columns: str) -> DataFrame:
        return df.select(*columns, "owner_id", violation_list(checks).alias("reasons"))

    unknown = ("unknown_user", c("owner_id").isNull())
    owned = strategies.join(owners, "user_id", "left")
    accepted = owned.where(c("owner_id").isNotNull()).select(c("id").alias("strategy_id"), F.lit(True).alias("_accepted"))
    placed = trades.join(owners, "user_id", "left").join(accepted, "strategy_id", "left")
    return {
        "users": judged(accounts, [("duplicate", c("owner_id") != c("id"))], *users.columns),
        "strategies": judged(owned, [unknown], *strategies.columns),
        "trades": judged(placed, [unknown, ("unknown_strategy", c("_accepted").isNull()), ("constraint", F.size(trade_violations()) > 0)],
                         *trades.columns),
    }
