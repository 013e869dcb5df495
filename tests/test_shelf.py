"""Shelf availability jobs against reference SQL and a row-by-row restatement."""

import datetime as dt
import math

import pytest

from shelfwise.plans import shelf
from tests.conftest import assert_matches_reference, data_root
from tests.shelf_reference import compute

SQL_JOBS = {
    "phantom_inventory": shelf.phantom_inventory_job,
    "clean_inventory": shelf.clean_inventory_job,
    "sales_velocity": shelf.sales_velocity_job,
    "min_lead_time": shelf.min_lead_time_job,
    "zero_sales_rate": shelf.zero_sales_rate_job,
    "zero_sales_streak": shelf.zero_sales_streak_job,
    "zero_sales_alert": shelf.zero_sales_alert_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_reference_sql(spark, name, folder):
    src = f"{data_root()}/{folder}"
    assert_matches_reference(SQL_JOBS[name](spark, src), name, src)


CHAIN_JOBS = {
    "estimated_on_hand": (shelf.estimated_on_hand_job, ["estimated_on_hand"]),
    "expected_stock": (shelf.expected_stock_job, ["min_expected_stock"]),
    "safety_stock": (shelf.safety_stock_job, ["safety_stock"]),
    "supply_alerts": (shelf.supply_alerts_job, ["pipeline_units", "low_stock", "short_pipeline"]),
    "lead_time_alert": (shelf.lead_time_alert_job, ["lead_time", "lead_date", "prev_lead_time", "overdue"]),
    "out_of_stock_alerts": (shelf.out_of_stock_alerts_job,
                            ["product_category", "daily_sales_units", "oos_alert", "zero_sales_flag",
                             "phantom_units", "phantom_flag"]),
    "sales_forecast": (shelf.sales_forecast_job, ["forecast_raw", "forecast"]),
    "off_sales_alert": (shelf.off_sales_alert_job, ["forecast", "deviation", "off_sales_flag"]),
    "on_shelf_alerts": (shelf.on_shelf_alerts_job, ["product_category", "forecast", "deviation", "off_sales_flag"]),
}

_REF = {}


def _reference(src):
    if src not in _REF:
        _REF[src] = compute(src)
    return _REF[src]


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHAIN_JOBS))
def test_matches_row_by_row_definition(spark, name, folder):
    src = f"{data_root()}/{folder}"
    job, cols = CHAIN_JOBS[name]
    ref = _reference(src)
    rows = job(spark, src).collect()
    assert len(rows) == len(ref)
    for r in rows:
        want = ref[(r.store_id, r.sku, r.date)]
        for c in cols:
            assert _close(r[c], want[c]), (name, c, r, want[c])


def test_flags_take_both_values(spark):
    src = f"{data_root()}/sf0.01"
    ref = _reference(src)
    for flag in ("phantom_flag", "oos_alert", "zero_sales_flag", "off_sales_flag", "overdue", "short_pipeline"):
        assert {v[flag] for v in ref.values()} == {0, 1}, flag


def test_store_alert_rates_add_up(spark):
    src = f"{data_root()}/sf0.01"
    ref = _reference(src)
    rows = {(r.store_id, r.month): r for r in shelf.store_alert_rates_job(spark, src).collect()}
    agg = {}
    for (s, _, d), v in ref.items():
        m = dt.date(d.year, d.month, 1)
        a = agg.setdefault((s, m), [0, 0, 0, 0, 0, 0])
        flags = [v["oos_alert"], v["zero_sales_flag"], v["phantom_flag"], v["off_sales_flag"]]
        a[0] += 1
        for i, f in enumerate(flags):
            a[1 + i] += f
        a[5] += max(flags)
    assert set(rows) == set(agg)
    for k, a in agg.items():
        r = rows[k]
        assert [r.series_days, r.oos_days, r.zero_sales_days, r.phantom_days, r.off_sales_days] == a[:5]
        assert math.isclose(r.any_alert_share, a[5] / a[0])


def test_hand_worked_series(spark):
    from pyspark.sql import Row
    base = dt.date(2025, 7, 1)
    on_hand, sales, repl = [10, 8, 25, 5, 5], [2, 2, 3, 1, 0], [0, 0, 20, 0, 0]
    rows = [Row(date=base + dt.timedelta(days=i), store_id=1, sku=1, product_category="x",
                total_sales_units=sales[i], on_hand_inventory_units=on_hand[i], replenishment_units=repl[i],
                replenishment_flag=1 if repl[i] else 0, units_on_order=0, units_in_transit=0, units_in_dc=0)
            for i in range(5)]
    p = shelf.with_estimate(shelf.with_clean(shelf.with_phantom(shelf.panel(spark.createDataFrame(rows)))))
    got = p.orderBy("date").collect()
    assert [r.phantom_units for r in got] == [0, 0, 0, 19, 0]
    assert [r.phantom_flag for r in got] == [0, 0, 0, 1, 0]
    assert [r.estimated_on_hand for r in got] == [0, 0, 17, 0, 0]


def test_forecast_of_rising_sales(spark):
    from pyspark.sql import Row
    base = dt.date(2025, 7, 1)
    rows = [Row(date=base + dt.timedelta(days=i), store_id=1, sku=1, total_sales_units=i + 1) for i in range(10)]
    got = shelf.with_forecast(shelf.panel(spark.createDataFrame(rows))).orderBy("date").collect()
    assert [round(r.forecast_raw, 6) for r in got[:4]] == [0.0, 0.8, 1.76, 2.752]
    assert [r.forecast for r in got[:4]] == [0, 1, 2, 3]


def test_store_forecast_beats_training_mean(spark):
    from shelfwise.plans import forecast
    src = f"{data_root()}/sf0.01"
    daily = spark.read.parquet(f"{src}/daily_stock.parquet")
    out, report = forecast.store_forecast(daily)
    rows = out.collect()
    stores = {r.store_id for r in spark.read.parquet(f"{src}/daily_stock.parquet").select("store_id").distinct().collect()}
    assert {r.store_id for r in rows} == stores
    assert all(dt.date(2026, 6, 20) <= r.date <= dt.date(2026, 6, 30) for r in rows)
    assert all(r.prediction is not None for r in rows)
    rep = report.first()
    assert rep.model_rmse < rep.mean_rmse


def test_hidden_stockout_days(spark):
    src = f"{data_root()}/sf0.01"
    ref = _reference(src)
    rows = {(r.store_id, r.sku): r for r in shelf.shelf_stockout_days_job(spark, src).collect()}
    import pyarrow.parquet as pq
    raw = {}
    for r in pq.read_table(f"{src}/daily_stock.parquet").to_pylist():
        raw.setdefault((r["store_id"], r["sku"], r["date"]), r)
    want = {}
    for (s, k, d), v in ref.items():
        oh = raw[(s, k, d)]["on_hand_inventory_units"]
        w = want.setdefault((s, k), [0, 0])
        w[0] += 1
        w[1] += int(v["estimated_on_hand"] == 0 and oh is not None and oh > 0)
    assert set(rows) == set(want)
    for key, (days, hidden) in want.items():
        assert (rows[key].days, rows[key].hidden_stockout_days) == (days, hidden)


def test_alert_episodes_example(spark):
    day = lambda k: dt.date(2026, 1, k)
    # Day 3 is missing, which ends nothing; day 5 is quiet.
    rows = [(1, 7, day(1), 1, 0, 0, 0, 2.0, 5), (1, 7, day(2), 0, 1, 0, 0, 2.5, 0), (1, 7, day(4), 1, 1, 0, 0, 2.0, 1),
            (1, 7, day(5), 0, 0, 0, 0, 9.0, 0), (1, 7, day(6), 0, 0, 1, 1, 3.0, 1), (2, 7, day(1), 0, 0, 1, 0, 1.0, 1), (2, 7, day(2), 0, 0, 0, 0, 1.0, 1)]
    flagged = spark.createDataFrame(rows, "store_id long, sku long, date date, oos_alert int, zero_sales_flag int, phantom_flag int, "
                                          "off_sales_flag int, daily_sales_units double, sales int")
    found = sorted(map(tuple, shelf.alert_episodes(flagged).collect()))
    assert found == [(1, 7, day(1), day(4), 3, 2, 2, 0, 0, 3.5, 0), (1, 7, day(6), day(6), 1, 0, 0, 1, 1, 2.0, 1),
                     (2, 7, day(1), day(1), 1, 0, 0, 1, 0, 0.0, 0)]


def test_episodes_hold_every_alerted_day(spark):
    src = f"{data_root()}/sf0.01"
    rates = shelf.store_alert_rates_job(spark, src).collect()
    episodes = shelf.shelf_alert_episodes_job(spark, src).collect()
    assert sum(r.alert_days for r in episodes) == round(sum(r.any_alert_share * r.series_days for r in rates)) > 0
    for days in shelf.EPISODE_FLAGS.values():
        assert sum(r[days] for r in episodes) == sum(r[days] for r in rates)
