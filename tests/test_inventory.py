"""Point-of-sale inventory jobs against their reference SQL and hand-worked cases."""

import datetime as dt

import pytest
from pyspark.sql import Row, functions as F

from shelfwise.plans import inventory
from tests.conftest import assert_matches_reference

JOBS = {
    "change_log": inventory.change_log_job,
    "effective_changes": inventory.effective_changes_job,
    "latest_counts": inventory.latest_counts_job,
    "count_markers": inventory.count_markers_job,
    "current_inventory": inventory.current_inventory_job,
    "count_reconciliation": inventory.count_reconciliation_job,
    "hourly_store_movement": inventory.hourly_store_movement_job,
}


def _t(h, m=0):
    return dt.datetime(2026, 9, 1, h, m)


def test_current_inventory_counts_changes_since_the_count(spark):
    latest = spark.createDataFrame([Row(store_id=1, item_id=7, id=1, employee_id=1,
                                        date_time=_t(10), quantity=100)])
    changes = spark.createDataFrame([
        Row(trans_id="a", item_id=7, store_id=1, date_time=_t(9), change_type="sale", quantity=-5),
        Row(trans_id="b", item_id=7, store_id=1, date_time=_t(10), change_type="sale", quantity=-2),
        Row(trans_id="c", item_id=7, store_id=1, date_time=_t(11), change_type="restock", quantity=10),
    ])
    row = inventory.current_inventory(latest, changes).collect()[0]
    assert (row.change_quantity, row.current_inventory, row.date_time) == (8, 108, _t(11))


def test_current_inventory_spans_many_days(spark):
    latest = spark.createDataFrame([Row(store_id=1, item_id=7, id=1, employee_id=1,
                                        date_time=dt.datetime(2026, 9, 1, 12), quantity=10)])
    rows = [Row(trans_id=str(d), item_id=7, store_id=1,
                date_time=dt.datetime(2026, 9, 1 + d, 11), change_type="sale", quantity=-1)
            for d in range(0, 10)]
    row = inventory.current_inventory(latest, spark.createDataFrame(rows)).collect()[0]
    assert row.change_quantity == -9
    assert row.date_time == dt.datetime(2026, 9, 10, 11)


def test_web_shop_pick_ups_are_not_effective(spark):
    stores = spark.createDataFrame([Row(store_id=1, name=" Online "), Row(store_id=2, name="Online Annex")])
    changes = spark.createDataFrame([
        Row(trans_id="a", item_id=1, store_id=1, date_time=_t(9), change_type_id=4, quantity=-3),
        Row(trans_id="b", item_id=1, store_id=2, date_time=_t(9), change_type_id=4, quantity=-3),
        Row(trans_id="c", item_id=1, store_id=1, date_time=_t(9), change_type_id=1, quantity=-1),
        Row(trans_id="d", item_id=1, store_id=3, date_time=_t(9), change_type_id=1, quantity=-1),
        Row(trans_id="e", item_id=1, store_id=2, date_time=_t(9), change_type_id=9, quantity=-1),
    ])
    kept = sorted(r.trans_id for r in inventory.effective_changes(changes, stores).collect())
    assert kept == ["b", "c"]


def test_latest_count_ignores_older_late_file(spark):
    counts = spark.createDataFrame([
        Row(id=2, item_id=1, employee_id=1, store_id=1, date_time=_t(12), quantity=7),
        Row(id=1, item_id=1, employee_id=1, store_id=1, date_time=_t(10), quantity=9),
        Row(id=2, item_id=1, employee_id=1, store_id=1, date_time=_t(12), quantity=7),
        Row(id=3, item_id=1, employee_id=1, store_id=1, date_time=_t(13), quantity=None),
    ])
    rows = inventory.latest_counts(counts).collect()
    assert [(r.id, r.quantity) for r in rows] == [(2, 7)]


def test_messages_accept_single_item_object_and_reject_bad_bodies(spark):
    # Message bodies made up for the test.
    msgs = spark.createDataFrame([
        Row(sequence_number=1, body='{"trans_id":"{ABC}","store_id":1,"date_time":"2026-09-01T10:00:00.000Z",'
                                    '"change_type_id":1,"items":{"item_id":5,"quantity":-1}}'),
        Row(sequence_number=2, body='{"trans_id":"x","store_id":1,"date_time":"2026-09-01T12:00:00.000+02:00",'
                                    '"change_type_id":2,"items":[{"item_id":6,"quantity":3},{"item_id":7,"quantity":null}]}'),
        Row(sequence_number=3, body='{"trans_id":"y","store_id":1,"date_time":"2026-09-01T10:00:00",'
                                    '"change_type_id":2,"items":[{"item_id":6,"quantity":3}]}'),
        Row(sequence_number=4, body='{"trans_id":"z","store_id":1,"da'),
        Row(sequence_number=5, body=''),
    ])
    rows = inventory.message_changes(inventory.parse_messages(msgs)).collect()
    got = sorted((r.trans_id, r.item_id, r.quantity, r.date_time) for r in rows)
    assert got == [("abc", 5, -1, _t(10)), ("x", 6, 3, _t(10))]


def test_oversized_transactions_split_into_one_item_messages(spark):
    import json
    lines = spark.createDataFrame([
        Row(trans_id="{T1}", item_id=i, store_id=1, date_time=_t(8), quantity=i, change_type_id=2)
        for i in range(1, 41)] + [
        Row(trans_id="t2", item_id=1, store_id=1, date_time=_t(9), quantity=-1, change_type_id=None)])
    rows = inventory.pack_transactions(lines, max_bytes=200).collect()
    t1 = sorted((r for r in rows if r.trans_id == "t1"), key=lambda r: r.part)
    assert [r.part for r in t1] == list(range(40))
    assert all(r.n_items == 1 and len(r.body.encode()) <= 200 for r in t1)
    doc = json.loads(t1[3].body)
    assert doc["items"] == [{"item_id": 4, "quantity": 4}]
    t2 = [r for r in rows if r.trans_id == "t2"][0]
    assert json.loads(t2.body) == {"trans_id": "t2", "store_id": 1, "date_time": "2026-09-01T09:00:00.000Z",
                                   "change_type_id": None, "items": [{"item_id": 1, "quantity": -1}]}


def test_count_file_export_round_trips(spark, sf_mid):
    from pyspark.sql import functions as F
    from shelfwise.operators.publish import table_location
    summary = inventory.count_file_export_job(spark, sf_mid)
    counts = spark.read.parquet(f"{sf_mid}/stock_counts.parquet")
    back = spark.read.option("header", True).schema(inventory.COUNT_FILE_SCHEMA).option(
        "timestampFormat", inventory.COUNT_FILE_TIME_FORMAT).csv(table_location(spark, "count_files"))
    cols = [f.name for f in inventory.COUNT_FILE_SCHEMA.fields]
    assert back.select(*cols).exceptAll(counts.select(*cols).distinct()).count() == 0
    assert counts.select(*cols).distinct().exceptAll(back.select(*cols)).count() == 0
    assert summary.agg(F.sum("rows")).collect()[0][0] == counts.select("id").distinct().count()


def test_exported_messages_parse_back_to_their_rows(spark, sf_mid):
    from pyspark.sql import functions as F
    msgs = inventory.store_export_to_messages_job(spark, sf_mid)
    doc = F.from_json("body", "trans_id string, store_id bigint, date_time string, change_type_id int, "
                              "items array<struct<item_id:bigint,quantity:int>>")
    back = msgs.select("*", doc.alias("d"))
    bad = back.filter(
        (F.col("d.trans_id") != F.col("trans_id")) | (F.col("d.store_id") != F.col("store_id"))
        | (inventory.parse_instant(F.col("d.date_time")) != F.col("date_time"))
        | ~F.col("d.change_type_id").eqNullSafe(F.col("change_type_id"))
        | (F.size("d.items") != F.col("n_items")))
    assert bad.count() == 0
    items = back.select("trans_id", F.explode("d.items").alias("it")).select(
        "trans_id", "it.item_id", "it.quantity")
    lines = inventory.line_changes(spark.read.parquet(f"{sf_mid}/change_lines.parquet")).distinct()
    want = lines.groupBy("trans_id", "item_id").agg(F.min("quantity").alias("quantity"))
    assert items.exceptAll(want).count() == 0 and want.exceptAll(items).count() == 0
    assert msgs.filter(F.octet_length("body") > inventory.MAX_MESSAGE_BYTES).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["store_export_to_messages", "count_file_export"])
def test_exports_match_reference_sql(spark, name, folder):
    from tests.conftest import data_root
    src = f"{data_root()}/{folder}"
    job = getattr(inventory, f"{name}_job")
    assert_matches_reference(job(spark, src), name, src)


def test_instants_need_a_whole_zone(spark):
    right = {"2026-09-01T10:00Z": 0, "2026-09-01T10:00:00.5Z": 0, "2026-09-01T12:00+02": 0, "2026-09-01T12:30:00+0230": 0, "2026-09-01T07:00-03:00": 0}
    wrong = ["2026-09-01T10:00", "2026-09-01T10:00Z:", "2026-09-01T10:00Z30", "2026-09-01T10:00+02:", "2026-09-01T25:00Z", "2026-09-01 10:00Z", "", None]
    table = spark.createDataFrame([(t,) for t in [*right, *wrong]], "text string")
    for row in table.withColumn("found", inventory.parse_instant(F.col("text"))).collect():
        assert (row.found and row.found.replace(microsecond=0)) == (_t(10) if row.text in right else None), row.text
