"""Sales mart, feature algebra, sketches and keyed feature-table merges."""

import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shelfwise.functions.features import Feature, FeatureSet, compute_features, row_stats
from shelfwise.plans import sales
from tests.conftest import data_root

SQL_JOBS = ["sales_mart", "customer_sales_features", "customer_feature_stats", "department_one_hot",
            "customer_ticket_summary", "customer_feature_merge"]


def test_multiply_chains_into_cross_product(spark):
    f = Feature("amount", "x", fallback=0, agg=F.sum)
    fs = FeatureSet((f,)).multiply("c", ["a", "b"]).multiply("m", [1, 2])
    assert fs.names == ["amount_a_1", "amount_a_2", "amount_b_1", "amount_b_2"]
    df = spark.createDataFrame([Row(k=1, c="a", m=1, x=5), Row(k=1, c="b", m=2, x=7), Row(k=2, c="z", m=1, x=1)])
    rows = {r.k: r for r in compute_features(df, ["k"], fs).collect()}
    assert (rows[1].amount_a_1, rows[1].amount_a_2, rows[1].amount_b_2) == (5, 0, 7)
    assert rows[2].amount_a_1 == 0
    with pytest.raises(ValueError):
        compute_features(df, ["k"], fs + fs)


def test_row_level_features_keep_every_row(spark):
    df = spark.createDataFrame([Row(x=1), Row(x=-2)])
    f = Feature("pos", "x", filters=(F.col("x") > 0,), fallback="")
    assert [r.pos for r in compute_features(df, [], f).collect()] == [1, None]


def test_row_stats_example(spark):
    df = spark.createDataFrame([Row(a=2.0, b=4.0, c=6.0), Row(a=None, b=3.0, c=None)])
    r = df.select(*row_stats(["a", "b", "c"], "s")).collect()
    assert (r[0].s_min, r[0].s_max, r[0].s_mean, r[0].s_stddev) == (2.0, 6.0, 4.0, 2.0)
    assert r[1].s_stddev is None and r[1].s_mean == 3.0


def test_transaction_sketch_accuracy(spark):
    src = f"{data_root()}/sf0.1"
    sk = {r.customer_id: r for r in sales.customer_transaction_sketch_job(spark, src).collect()}
    lines = pq.read_table(f"{src}/ticket_lines.parquet").to_pylist()
    exact = {}
    for r in lines:
        if r["customer_id"] is not None:
            exact.setdefault(r["customer_id"], set()).add((r["ticket_number"], r["sold_date"]))
    errs = [abs(sk[c].estimated_transactions - len(s)) / len(s) for c, s in exact.items() if len(s) >= 50]
    assert errs, "no customer with 50 transactions"
    assert statistics.median(errs) <= 0.15
    assert sum(e <= 0.40 for e in errs) >= 0.95 * len(errs)
    assert all(len(r.signature) == 64 for r in sk.values())


def test_signature_of_union_is_slotwise_minimum(spark):
    rows = [Row(customer_id=1, ticket_number=i, sold_date=None) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id bigint, ticket_number bigint, sold_date date")
    a = sales.transaction_sketch(df.filter("ticket_number < 20")).collect()[0].signature
    b = sales.transaction_sketch(df.filter("ticket_number >= 10")).collect()[0].signature
    u = sales.transaction_sketch(df.union(df)).collect()[0].signature
    assert u == [min(x, y) for x, y in zip(a, b)]


def test_sketch_overlap_tracks_exact_jaccard(spark):
    src = f"{data_root()}/sf0.1"
    est = {r.customer_id: r for r in sales.customer_sketch_overlap_job(spark, src).collect()}
    mart = sales.sales_mart_job(spark, src).filter("customer_id IS NOT NULL").select(
        "customer_id", "ticket_number", "sold_date", "category", "month_id").collect()
    a, b = {}, {}
    for r in mart:
        t = (r.ticket_number, r.sold_date)
        if r.category == "snacks":
            a.setdefault(r.customer_id, set()).add(t)
        if r.month_id == 202512:
            b.setdefault(r.customer_id, set()).add(t)
    errs = []
    for c in set(a) | set(b):
        sa, sb = a.get(c, set()), b.get(c, set())
        if len(sa | sb) >= 50:
            errs.append(abs(est[c].jaccard - len(sa & sb) / len(sa | sb)))
    assert set(est) == set(a) | set(b)
    assert errs and sum(errs) / len(errs) <= 0.08


def test_merge_is_idempotent(spark, sf_mid):
    first = sales.customer_feature_merge_job(spark, sf_mid).collect()
    mart = sales._mart(spark, sf_mid)
    again = sales.merge_features(sales.customer_sales_features(
        mart.filter(F.col("sold_date") >= F.lit(sales.MERGE_CUTOFF).cast("date"))
        .select("customer_id").distinct().join(mart, "customer_id")), "customer_features_merged").collect()
    assert sorted(first) == sorted(again)
    ids = [r.customer_id for r in again]
    assert len(ids) == len(set(ids))
