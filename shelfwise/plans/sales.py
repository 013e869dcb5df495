"""Customer sales features from till receipts, kept in a keyed feature table.

Till lines (``ticket_lines``) joined to ``products`` form a denormalised sales
mart partitioned by month. Customer features are declared with the feature
algebra (``shelfwise.functions.features``), sketches of each customer's
transactions give cheap distinct counts and overlaps, and the feature table is
refreshed by merging recomputed customers rather than rewriting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import sketches
from shelfwise.functions.features import Feature, FeatureSet, compute_features, one_hot, row_stats
from shelfwise.functions.time import month_id
from shelfwise.operators.publish import key_bucket, merge_into, write_table
from shelfwise.session import prepare
from shelfwise.sources.tables import read_table

# Categories and months the customer features are multiplied over.
FEATURE_CATEGORIES = ("snacks", "beverages", "frozen")
FEATURE_MONTHS = (202512, 202511, 202510)
# Departments that get a one-hot column.
ONE_HOT_DEPARTMENTS = ("produce", "snacks", "beverages", "frozen")
# Separator joining ticket number and date into one transaction value.
TRANSACTION_SEPARATOR = "|"
# Hash buckets the feature table is partitioned by, so a merge rewrites only
# the buckets holding updated customers.
FEATURE_TABLE_BUCKETS = 32
MART_COLUMNS = ["ticket_number", "sold_date", "store_id", "customer_id", "item_id", "quantity", "sales_price",
                "net_paid", "category", "weekend", "month_id"]


def sales_mart(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every till line with its product's department as category, a weekend flag
    and a ``yyyymm`` month key. ``products`` is a fixed-size catalogue."""
    cats = products.select(F.col("product_id").cast("bigint").alias("item_id"), F.col("department").alias("category"))
    out = lines.join(cats, "item_id", "left")
    out = out.withColumns({
        "weekend": F.when(F.dayofweek("sold_date").isin(1, 7), "Y").otherwise("N"),
        "month_id": month_id(F.col("sold_date")),
    })
    return out.select(*MART_COLUMNS)


def transaction_value():
    return F.concat_ws(TRANSACTION_SEPARATOR, F.col("ticket_number").cast("string"), F.col("sold_date").cast("string"))


def sales_catalog() -> dict[str, Feature]:
    """Named feature definitions over the sales mart."""
    zero = F.lit(0).cast("decimal(9,2)")
    positive_paid = F.when(F.col("net_paid") > 0, F.col("net_paid")).otherwise(zero)
    return {
        "total_sales": Feature("total_sales", positive_paid, fallback=zero, agg=F.sum),
        "total_trans": Feature("total_trans", F.struct("ticket_number", "sold_date"), agg=F.count_distinct),
    }


def customer_feature_set() -> FeatureSet:
    cat = sales_catalog()
    sales = FeatureSet((cat["total_sales"],)).multiply("category", FEATURE_CATEGORIES).multiply(
        "month_id", FEATURE_MONTHS)
    return FeatureSet((cat["total_trans"],)) + sales


def customer_sales_features(mart: DataFrame) -> DataFrame:
    buyers = mart.filter(F.col("customer_id").isNotNull())
    out = compute_features(buyers, ["customer_id"], customer_feature_set())
    return out.select(F.col("customer_id").cast("bigint"), *customer_feature_set().names)


def check_unique(df: DataFrame, keys) -> None:
    """Fail when a key occurs twice (a distributed check, nothing collected)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"key {list(keys)} is not unique")


FEATURE_TABLE_PROPERTIES = {
    "primary_key": "customer_id",
    "description": "Per customer: transaction count and positive net sales per category and month.",
}


def create_feature_table(features: DataFrame, name: str, keys=("customer_id",),
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Write a keyed feature table, partitioned by key bucket for later merges."""
    check_unique(features, keys)
    out = features.withColumn("key_bucket", key_bucket(list(keys), FEATURE_TABLE_BUCKETS))
    stored = write_table(out, name, partition_by=["key_bucket"], properties=properties or FEATURE_TABLE_PROPERTIES)
    return stored.select(*features.columns)


def merge_features(updates: DataFrame, name: str, keys=("customer_id",),
                   properties: dict[str, str] | None = None) -> DataFrame:
    check_unique(updates, keys)
    out = updates.withColumn("key_bucket", key_bucket(list(keys), FEATURE_TABLE_BUCKETS))
    stored = merge_into(out, name, list(keys), partition_by=["key_bucket"],
                        properties=properties or FEATURE_TABLE_PROPERTIES)
    return stored.select(*updates.columns)


def customer_feature_stats(features: DataFrame) -> DataFrame:
    cols = [F.col("customer_id")]
    for c in FEATURE_CATEGORIES:
        cols += row_stats([f"total_sales_{c}_{m}" for m in FEATURE_MONTHS], c)
    cols += row_stats([f"total_sales_{c}_{m}" for c in FEATURE_CATEGORIES for m in FEATURE_MONTHS], "all")
    return features.select(*cols)


def department_one_hot(products: DataFrame) -> DataFrame:
    out = one_hot(products.select(F.col("product_id").cast("bigint"), "department"), "department",
                  ONE_HOT_DEPARTMENTS)
    return out.select("product_id", *[F.col(f"is_{d}").cast("int") for d in ONE_HOT_DEPARTMENTS])


def transaction_sketch(lines: DataFrame) -> DataFrame:
    """Per customer: 64-slot MinHash signature of their transactions and its estimate."""
    buyers = lines.filter(F.col("customer_id").isNotNull())
    agg = buyers.groupBy(F.col("customer_id").cast("bigint").alias("customer_id")).agg(
        *sketches.signature_aggs(transaction_value()))
    sig = sketches.signature()
    return agg.select("customer_id", sig.alias("signature"),
                      sketches.cardinality(sig).alias("estimated_transactions"))


def sketch_overlap(mart: DataFrame, category: str = "snacks", month: int = 202512) -> DataFrame:
    """Per customer: estimated overlap of transactions with a ``category`` line and
    transactions in ``month``, from two signatures built in the same pass."""
    buyers = mart.filter(F.col("customer_id").isNotNull())
    value = transaction_value()
    hashes = sketches.slot_hashes(value)
    in_a = F.col("category") == F.lit(category)
    in_b = F.col("month_id") == F.lit(month)
    aggs = [F.min(F.when(in_a, h)).alias(f"_a{i}") for i, h in enumerate(hashes)]
    aggs += [F.min(F.when(in_b, h)).alias(f"_b{i}") for i, h in enumerate(hashes)]
    sig = buyers.groupBy("customer_id").agg(*aggs)
    sig = sig.filter(F.col("_a0").isNotNull() | F.col("_b0").isNotNull())
    a, b = sketches.signature("_a"), sketches.signature("_b")
    sig = sig.select("customer_id", sketches.jaccard(a, b).alias("jaccard"), sketches.union(a, b).alias("_u"))
    sig = sig.withColumn("union_estimate", sketches.cardinality(F.col("_u")))
    return sig.select(F.col("customer_id").cast("bigint"), "jaccard", "union_estimate",
                      F.round(F.col("jaccard") * F.col("union_estimate")).cast("bigint").alias("overlap_estimate"))


def ticket_summary(lines: DataFrame) -> DataFrame:
    """Distribution of distinct tickets per customer, with exact lower quartiles.

    Quartiles come from the histogram of ticket counts (one row per distinct
    count), which stays small however many customers there are.
    """
    per = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("ticket_number").alias("n"))
    moments = per.agg(F.count(F.lit(1)).alias("customers"), F.avg("n").alias("mean"),
                      F.stddev_samp("n").alias("stddev"), F.min("n").alias("min_tickets"),
                      F.max("n").alias("max_tickets"))
    hist = per.groupBy("n").agg(F.count(F.lit(1)).alias("c"))
    cum = hist.withColumn("cum", F.sum("c").over(Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
    total = F.sum("c").over(Window.partitionBy())
    cum = cum.withColumn("share", F.col("cum") / total)
    qs = cum.agg(*[F.min(F.when(F.col("share") >= q, F.col("n"))).alias(name)
                   for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    out = moments.crossJoin(qs)
    return out.select("customers", "mean", "stddev", F.col("min_tickets").cast("bigint"),
                      F.col("q25").cast("bigint"), F.col("q50").cast("bigint"), F.col("q75").cast("bigint"),
                      F.col("max_tickets").cast("bigint"))


# ---------------------------------------------------------------- jobs

def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_mart(read_table(spark, source_dir, "ticket_lines"), read_table(spark, source_dir, "products"))


def sales_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the mart partitioned by month, clustered by date and category."""
    prepare(spark)
    return write_table(_mart(spark, source_dir), "sales_mart", partition_by=["month_id"],
                       cluster_by=["sold_date", "category"]).select(*MART_COLUMNS)


def customer_sales_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return create_feature_table(customer_sales_features(_mart(spark, source_dir)), "customer_sales_features")


def customer_feature_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return customer_feature_stats(customer_sales_features(_mart(spark, source_dir)))


def department_one_hot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return department_one_hot(read_table(spark, source_dir, "products"))


def customer_transaction_sketch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return transaction_sketch(read_table(spark, source_dir, "ticket_lines"))


def customer_sketch_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return sketch_overlap(_mart(spark, source_dir))


# Lines before this date build the table; later lines arrive as an update.
MERGE_CUTOFF = "2025-12-01"


def customer_feature_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table from earlier lines, then merge customers with new lines."""
    prepare(spark)
    mart = _mart(spark, source_dir)
    name = "customer_features_merged"
    create_feature_table(customer_sales_features(mart.filter(F.col("sold_date") < F.lit(MERGE_CUTOFF).cast("date"))),
                         name)
    touched = mart.filter(F.col("sold_date") >= F.lit(MERGE_CUTOFF).cast("date")).filter(
        F.col("customer_id").isNotNull()).select("customer_id").distinct()
    updates = customer_sales_features(mart.join(touched, "customer_id", "left_semi"))
    return merge_features(updates, name)


def customer_ticket_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return ticket_summary(read_table(spark, source_dir, "ticket_lines"))
