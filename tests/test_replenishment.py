"""Reorder list, loss report and shelf panel against plain loops over changes and counts."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.plans import inventory, replenishment, shelf
from tests.conftest import data_root

DAYS = [dt.date(2026, 9, 1) + dt.timedelta(days=k) for k in range(28)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def products(spark, source):
    return {r.product_id: r for r in spark.read.parquet(f"{source}/products.parquet").collect()}


def by_pair(rows):
    out = defaultdict(list)
    for row in rows:
        out[row.store_id, row.item_id].append(row)
    return out


def test_reorder_list(spark, source, products):
    want = {}
    for r in inventory.current_inventory_job(spark, source).collect():
        safety = products[r.item_id].safety_stock_quantity if r.item_id in products else None
        if safety is not None and r.current_inventory < safety:
            want[r.store_id, r.item_id] = (products[r.item_id].supplier_id, r.current_inventory, safety, safety - r.current_inventory)
    found = replenishment.store_reorder_list_job(spark, source).collect()
    assert want and {(r.store_id, r.item_id): tuple(r[2:]) for r in found} == want and len(found) == len(want)


def test_transfer_plan_fills_gaps_in_order_of_stores(spark):
    """The example by hand, then random stock against a queue of single units."""
    rng = random.Random(9)
    stock = {(1, 1): 7, (1, 2): 6, (1, 5): 15, (1, 6): 11, (1, 7): 10}
    stock |= {(item, store): rng.randint(-5, 25) for item in range(2, 40) for store in range(1, 9)}
    table = spark.createDataFrame([(*key, n) for key, n in stock.items()], "item_id long, store_id long, current_inventory long")
    goods = spark.createDataFrame([(item, None if item == 39 else 10) for item in range(1, 40)], "product_id long, safety_stock_quantity int")
    want = Counter()
    for item in range(1, 39):
        units = sorted((store, n - 10) for (i, store), n in stock.items() if i == item)
        lacking, spare = ([store for store, n in units for _ in range(sign * n)] for sign in (-1, 1))
        want.update((item, giver, taker) for taker, giver in zip(lacking, spare))
    found = replenishment.transfer_plan(table, goods).collect()
    assert {tuple(r[:3]): r.units for r in found} == want and len(found) == len(want)
    assert {k[1:]: n for k, n in want.items() if k[0] == 1} == {(5, 1): 3, (5, 2): 2, (6, 2): 1}


def test_loss_report(spark, source, products):
    want = defaultdict(lambda: [0, 0, 0])
    department = lambda r: (r.store_id, products[r.item_id].department_id if r.item_id in products else None)
    for r in inventory.effective_changes_job(spark, source).collect():
        sums = want[department(r)]
        sums[0] -= r.quantity if r.change_type in ("sale", "bopis") else 0
        sums[1] -= r.quantity if r.change_type == "shrinkage" else 0
    for r in inventory.count_reconciliation_job(spark, source).collect():
        want[department(r)][2] -= r.variance
    found = {(r.store_id, r.department_id): r for r in replenishment.inventory_loss_report_job(spark, source).collect()}
    assert want and found.keys() == want.keys()
    for key, (sold, reported, unexplained) in want.items():
        assert tuple(found[key])[2:5] == (sold, reported, unexplained)
        assert found[key].loss_share == (pytest.approx((reported + unexplained) / sold) if sold > 0 else None)


def test_shelf_panel(spark, source, products):
    counts = by_pair(r for r in spark.read.parquet(f"{source}/stock_counts.parquet").collect() if r.quantity is not None)
    changes = by_pair(inventory.effective_changes_job(spark, source).collect())
    found = {(r.store_id, r.sku, r.date): tuple(r[3:]) for r in replenishment.store_shelf_panel_job(spark, source).collect()}
    want = 0
    for (store, item), counted in counts.items():
        for day in DAYS:
            midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            before = [(c.date_time, c.id, c.quantity) for c in counted if c.date_time < midnight]
            if not before:
                continue
            at, _, quantity = max(before)
            moved = changes[store, item]
            today = [c for c in moved if c.date_time.date() == day]
            restocked = sum(c.quantity for c in today if c.change_type == "restock")
            want += 1
            assert found[store, item, day] == (
                products[item].department if item in products else None,
                -sum(c.quantity for c in today if c.change_type in ("sale", "bopis")),
                quantity + sum(c.quantity for c in moved if at <= c.date_time < midnight), restocked, int(restocked > 0))
    assert want == len(found) > 0


def test_earlier_counts_and_changes_set_the_opening_stock(spark):
    at = lambda *time: dt.datetime(2026, 8, *time)
    changes = spark.createDataFrame([(5, 1, at(20, 9), "restock", 100), (5, 1, at(30, 9), "sale", -3), (6, 1, at(30, 9), "sale", -3)],
                                    "item_id long, store_id long, date_time timestamp, change_type string, quantity int")
    counts = spark.createDataFrame([(1, 5, 1, at(25, 6), 20)], "id long, item_id long, store_id long, date_time timestamp, quantity int")
    products = spark.createDataFrame([], "product_id long, department string")
    found = replenishment.shelf_panel(changes, counts, products).collect()
    assert [r.date for r in sorted(found, key=lambda r: r.date)] == DAYS
    assert {(r.sku, r.on_hand_inventory_units, r.total_sales_units, r.replenishment_flag) for r in found} == {(5, 17, 0, 0)}


def test_shelf_alerts_run_on_the_panel(spark, source):
    panel = replenishment.store_shelf_panel_job(spark, source)
    checked = shelf.with_phantom(shelf.panel(panel))
    assert checked.count() == panel.count() > 0
