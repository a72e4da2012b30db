import json

import pytest
from pyspark.sql import functions as F

from barsmith.plans import tables as P
from barsmith.plans import trading as TR
from compare import assert_same, duck

CASES = [
    (P.select_where, P.SELECT_WHERE_SQL),
    (P.row_exists, P.ROW_EXISTS_SQL),
    (P.history_lookup, P.HISTORY_LOOKUP_SQL),
    (P.paginate, P.PAGINATE_SQL),
    (P.update_where, P.UPDATE_WHERE_SQL),
    (P.delete_where, P.DELETE_WHERE_SQL),
    (P.upsert_alert_thresholds, P.UPSERT_ALERT_THRESHOLDS_SQL),
    (P.upsert_notification_settings, P.UPSERT_NOTIFICATION_SETTINGS_SQL),
    (TR.trades_with_strategy, TR.TRADES_WITH_STRATEGY_SQL),
    (TR.trades_at_bar, TR.TRADES_AT_BAR_SQL),
    (TR.trades_without_bars, TR.TRADES_WITHOUT_BARS_SQL),
    (TR.user_activity, TR.USER_ACTIVITY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_match_sql(spark, sf01, job, sql):
    # The default day of user activity holds no trades at this scale.
    assert_same(job(spark, sf01), duck(sf01), sql, allow_empty=job is TR.user_activity)


def test_user_activity_over_a_wider_window(spark, sf01):
    from barsmith.operators.trading import user_activity
    from barsmith.sources.tables import read_table

    got = user_activity(read_table(spark, sf01, "trades"), read_table(spark, sf01, "users"),
                        hours=24 * 60, as_of="2024-12-29T00:00:00+00:00")
    sql = TR.USER_ACTIVITY_SQL.replace("2024-12-30 00:00:00+00", "2024-10-30 00:00:00+00").replace(
        "2024-12-31 00:00:00+00", "2024-12-29 00:00:00+00")
    assert_same(got, duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, allow_empty=True)


def test_select_one_returns_a_match(spark, sf01):
    rows = P.select_one(spark, sf01).collect()
    assert len(rows) == 1 and rows[0].status == "REJECTED"


def test_counts_are_reported(spark, sf01):
    upd = P.update_where(spark, sf01)
    dele = P.delete_where(spark, sf01)
    con = duck(sf01)
    assert upd.rows_changed == con.execute("SELECT count(*) FROM trades WHERE status = 'PENDING'").fetchall()[0][0]
    assert dele.rows_removed == con.execute("SELECT count(*) FROM trades WHERE status = 'REJECTED'").fetchall()[0][0]


def test_empty_delete_is_refused(spark, sf01):
    from barsmith.operators.tables import delete_where
    from barsmith.sources.tables import read_table

    with pytest.raises(ValueError):
        delete_where(read_table(spark, sf01, "trades"), {})


@pytest.mark.parametrize("limit", [1, 7, 1000, 10**9])
def test_bars_with_trades_is_capped_and_paired(spark, sf01, limit):
    from barsmith.operators import trading as T
    from barsmith.sources.tables import read_table

    bars, trades = read_table(spark, sf01, "market_data"), read_table(spark, sf01, "trades")
    rows = T.bars_with_trades(bars, trades, limit).collect()
    pairs = duck(sf01).execute(
        "SELECT count(*) FROM market_data b JOIN trades t ON b.symbol = t.symbol").fetchone()[0]
    assert len(rows) == min(pairs, limit)
    assert len({(r.bar_id, r.trade_id) for r in rows}) == len(rows)
    bar_symbol = {r.id: r.symbol for r in bars.select("id", "symbol").collect()}
    trade_symbol = {r.id: r.symbol for r in trades.select("id", "symbol").collect()}
    assert all(bar_symbol[r.bar_id] == r.symbol == trade_symbol[r.trade_id] for r in rows)


def test_strategy_counters_keep_other_keys(spark, sf01):
    from barsmith.sources.tables import read_table

    out = {r.id: r for r in TR.strategy_trade_counters(spark, sf01).collect()}
    before = {r.id: r.performance_metrics for r in read_table(spark, sf01, "strategies").collect()}
    n = {r.strategy_id: r["count"] for r in read_table(spark, sf01, "trades").groupBy("strategy_id").count().collect()}
    assert set(out) == set(before)
    for sid, row in out.items():
        old = json.loads(before[sid]) if before[sid] else {}
        if not isinstance(old, dict):
            old = {}
        if sid in n:
            new = json.loads(row.performance_metrics)
            assert new["total_trades"] == int(old.get("total_trades", 0)) + n[sid]
            assert new["last_trade_time"] == "2025-01-01 00:00:00"
            for k, v in old.items():
                if k not in ("total_trades", "last_trade_time"):
                    assert new[k] == v
        else:
            assert row.performance_metrics == before[sid]
