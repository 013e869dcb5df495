"""Streams equal their batch definitions across several micro-batches and restarts."""

import datetime as dt
import json
import os
import re
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import inventory
from shelfwise.streaming import changes, counts
from tests.conftest import assert_rows_equal, data_root


def _slices(spark, df, order, n, folder):
    """Write ``df`` as ``n`` files in ``order``, oldest first, so files arrive in that order."""
    os.makedirs(folder, exist_ok=True)
    rows = df.withColumn("_slice", F.ntile(n).over(__import__("pyspark").sql.Window.orderBy(order)))
    for i in range(1, n + 1):
        part = rows.filter(F.col("_slice") == i).drop("_slice")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


_ISO = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)$")


def _python_ingest(path):
    """Plain restatement of the message ingest rules."""
    msgs = sorted(pq.read_table(path).to_pylist(), key=lambda r: r["sequence_number"])
    best, prev = {}, None
    for m in msgs:
        try:
            doc = json.loads(m["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict):
            continue
        tid, store, when, ctype, items = (doc.get("trans_id"), doc.get("store_id"), doc.get("date_time"),
                                          doc.get("change_type_id"), doc.get("items"))
        if not (isinstance(tid, str) and isinstance(store, int) and isinstance(when, str) and _ISO.match(when)
                and isinstance(ctype, int)):
            continue
        if isinstance(items, dict):
            items = [items]
        if not isinstance(items, list):
            continue
        t = dt.datetime.fromisoformat(when.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        late = prev is not None and t < prev - dt.timedelta(hours=1)
        prev = t if prev is None else max(prev, t)
        if late:
            continue
        tid = tid.strip()
        if tid.startswith("{") and tid.endswith("}"):
            tid = tid[1:-1]
        tid = tid.lower()
        for it in items:
            if not isinstance(it, dict) or it.get("item_id") is None or it.get("quantity") is None:
                continue
            key = (tid, it["item_id"])
            if key not in best:
                best[key] = (tid, it["item_id"], store, t, ctype, it["quantity"], m["sequence_number"])
    return list(best.values())


def test_change_stream_matches_rules_with_batches_and_restart(spark):
    src = f"{data_root()}/sf0.01"
    work = tempfile.mkdtemp(prefix="change-stream-")
    landing = os.path.join(work, "landing")
    msgs = spark.read.parquet(f"{src}/change_messages.parquet")
    _slices(spark, msgs, "sequence_number", 6, landing)
    first, rest = sorted(os.listdir(landing))[:3], sorted(os.listdir(landing))[3:]
    parked = os.path.join(work, "parked")
    os.makedirs(parked)
    for f in rest:
        os.rename(os.path.join(landing, f), os.path.join(parked, f))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    stream = lambda: spark.readStream.schema(changes.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    changes.change_stream(spark, stream(), out, ck)
    for f in rest:
        os.rename(os.path.join(parked, f), os.path.join(landing, f))
        time.sleep(0.05)
    got = changes.change_stream(spark, stream(), out, ck)
    want = _python_ingest(f"{src}/change_messages.parquet")
    assert_rows_equal(got.collect(), want)
    assert_rows_equal(changes.ingest_all(msgs).collect(), want)
    batches = {r.batch_id for r in spark.read.parquet(os.path.join(out, "changes")).select("batch_id").collect()}
    assert len(batches) == 6


def test_count_stream_keeps_newest_in_any_order(spark):
    src = f"{data_root()}/sf0.01"
    work = tempfile.mkdtemp(prefix="count-stream-")
    files = os.path.join(work, "files")
    table = spark.read.parquet(f"{src}/stock_counts.parquet")
    inventory.export_count_files(table, files)
    got = counts.ingest_count_stream(spark, counts.read_count_files(spark, files, 3), os.path.join(work, "out"),
                                     os.path.join(work, "ck"))
    assert_rows_equal(got.collect(), inventory.latest_counts(table).collect())
    markers = counts.markers_table(spark, os.path.join(work, "out"))
    assert_rows_equal(markers.collect(), inventory.count_markers(table).collect())
    again = counts.ingest_count_stream(spark, counts.read_count_files(spark, files, 3), os.path.join(work, "out"),
                                       os.path.join(work, "ck"))
    assert_rows_equal(again.collect(), got.collect())


@pytest.fixture
def two_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _batches(spark, folder):
    return {r.batch_id for r in spark.read.parquet(folder).select("batch_id").distinct().collect()}


def test_small_message_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="small-messages-")
    # Made-up messages.
    body = json.dumps({"trans_id": "{A}", "store_id": 1, "date_time": "2026-01-05T08:00:00Z", "change_type_id": 1,
                       "items": [{"item_id": 5, "quantity": -1}]})
    for n in range(3):
        spark.createDataFrame([(n, 0, dt.datetime(2026, 1, 5), body)], changes.MESSAGE_SCHEMA).coalesce(1).write.mode(
            "append").parquet(os.path.join(work, "change_messages.parquet"))
    got = changes.change_stream_ingest_job(spark, work).collect()
    assert [(r.trans_id, r.item_id, r.sequence_number) for r in got] == [("a", 5, 0)]
    assert _batches(spark, os.path.join(changes.job_paths(spark, "change_stream_ingest", work)[0], "max_date_time")) == {0}
