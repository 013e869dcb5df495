"""What stores should do about their stock: reorder, share it, look into losses, watch their shelves.

All jobs start from the same change history and physical counts as the current inventory
(``shelfwise.plans.inventory``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.intervals import epoch_day
from shelfwise.operators.publish import write_table
from shelfwise.operators.relational import latest_per_key, safe_ratio
from shelfwise.plans import inventory as I
from shelfwise.session import prepare
from shelfwise.sources.tables import read_table

# First and last day of the shelf panel.
PANEL_DAYS = ("2026-09-01", "2026-09-28")
PAIR = ["store_id", "item_id"]
# Change types that count as sales.
SOLD = ("sale", "bopis")


def reorder_list(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose current stock is below the product's safety stock, with the units missing.
    Negative stock is made up for as well."""
    wanted = products.select(F.col("product_id").cast("bigint").alias("item_id"), F.col("supplier_id").cast("bigint"),
                             F.col("safety_stock_quantity").cast("int"))
    short = inventory.join(wanted, "item_id").filter(F.col("current_inventory") < F.col("safety_stock_quantity"))
    return short.select(*PAIR, "supplier_id", "current_inventory", "safety_stock_quantity",
                        (F.col("safety_stock_quantity") - F.col("current_inventory")).alias("missing_units"))


def transfer_plan(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units to move between stores, so that what some can spare fills what others lack.

    Per item the lacking units stand in a line by store, and so do the spare ones; units at
    the same place are matched. Both lines are cut where a store ends in either. Each cut
    then belongs to one store on both sides, so stores are never paired with all others.
    """
    safety = products.select(F.col("product_id").cast("bigint").alias("item_id"), F.col("safety_stock_quantity").cast("bigint").alias("safety"))
    over = inventory.join(safety, "item_id").select("item_id", "store_id", (F.col("current_inventory") - F.col("safety")).alias("over"))
    over = over.filter("over <> 0").withColumn("spares", F.col("over") > 0)
    line = Window.partitionBy("item_id", "spares").orderBy("store_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = over.withColumn("end", F.sum(F.abs("over")).over(line))
    cuts = ends.groupBy("item_id", "end").agg(F.max(F.when(F.col("spares"), F.col("store_id"))).alias("giver"),
                                              F.max(F.when(~F.col("spares"), F.col("store_id"))).alias("taker"))
    by_end = Window.partitionBy("item_id").orderBy("end")
    # The store that a cut belongs to is the first to end there or later.
    later = Window.partitionBy("item_id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = cuts.select("item_id", F.last("giver", ignorenulls=True).over(later).alias("from_store_id"),
                        F.last("taker", ignorenulls=True).over(later).alias("to_store_id"),
                        (F.col("end") - F.lag("end", 1, 0).over(by_end)).cast("bigint").alias("units"))
    return moved.filter("from_store_id is not null and to_store_id is not null")


def loss_report(changes: DataFrame, reconciled: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and department: units sold, units reported lost, and units that counts find
    missing, with both losses as a share of sales.

    Items without a product or department share one row of each store. Changes and counts
    shrink to one row an item before they meet the products.
    """
    units = lambda test: -F.sum(F.when(test, F.col("quantity")).otherwise(0))
    sums = ["sold_units", "reported_loss_units", "unexplained_loss_units"]
    moved = changes.groupBy(*PAIR).agg(units(F.col("change_type").isin(*SOLD)).alias(sums[0]),
                                       units(F.col("change_type") == "shrinkage").alias(sums[1]), F.lit(0).alias(sums[2]))
    counted = reconciled.groupBy(*PAIR).agg(F.lit(0).alias(sums[0]), F.lit(0).alias(sums[1]),
                                            (-F.sum("variance")).alias(sums[2]))
    departments = products.select(F.col("product_id").cast("bigint").alias("item_id"), F.col("department_id").cast("int"))
    out = (moved.unionByName(counted).join(departments, "item_id", "left").groupBy("store_id", "department_id")
           .agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]))
    share = safe_ratio(F.col(sums[1]) + F.col(sums[2]), F.when(F.col(sums[0]) > 0, F.col(sums[0])))
    return out.withColumn("loss_share", share)


def shelf_panel(changes: DataFrame, counts: DataFrame, products: DataFrame, days: tuple[str, str] = PANEL_DAYS) -> DataFrame:
    """One row per store, item and day from the item's first count on: sales, restocks and the
    stock when the day ends.

    Each day is summed first, with the changes since its last count apart. Stock is then the
    newest count plus those and all later days, which running totals give in one pass over
    the days of an item; a busy item is no longer there than a slow one.
    """
    first, last = (epoch_day(F.lit(day).cast("timestamp")) for day in days)
    day = [*PAIR, "day"]
    usable = I.usable_counts(counts).withColumn("day", epoch_day("date_time"))
    last_counts = latest_per_key(usable, day, ["date_time", "id"], ["date_time", "quantity"])
    daily_counts = last_counts.select(*day, F.col("date_time").alias("counted_at"), F.col("quantity").cast("bigint").alias("counted"))
    events = changes.withColumn("day", epoch_day("date_time")).join(daily_counts, day, "left")
    total = lambda test: F.sum(F.when(test, F.col("quantity")).otherwise(0)).cast("bigint")
    moved = events.groupBy(*day).agg(
        (-total(F.col("change_type").isin(*SOLD))).alias("sales"), total(F.col("change_type") == "restock").alias("restocked"),
        F.sum("quantity").cast("bigint").alias("change"), total(F.col("date_time") >= F.col("counted_at")).alias("since_count"))
    # Days without changes, or with nothing but a count, come from these.
    begins = F.greatest(F.min("day"), first)
    calendar = (daily_counts.groupBy(*PAIR).agg(begins.alias("begins")).filter(F.col("begins") <= last)
                .select(*PAIR, F.explode(F.sequence("begins", last)).alias("day")))
    every = moved
    for more in (daily_counts.drop("counted_at"), calendar):
        every = every.unionByName(more, allowMissingColumns=True)
    sums = ["sales", "restocked", "change", "since_count"]
    rows = every.groupBy(*day).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.max("counted").alias("counted"))
    so_far = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("moved", F.sum("change").over(so_far))
    at_count = F.col("counted") + F.col("since_count") - F.col("moved")
    rows = rows.withColumn("stock", F.last(at_count, ignorenulls=True).over(so_far) + F.col("moved"))
    category = products.select(F.col("product_id").cast("bigint").alias("item_id"), F.col("department").alias("product_category"))
    return (rows.filter(F.col("stock").isNotNull() & F.col("day").between(first, last)).join(category, "item_id", "left")
            .select("store_id", F.col("item_id").alias("sku"), F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
                    "product_category", F.col("sales").alias("total_sales_units"), F.col("stock").alias("on_hand_inventory_units"),
                    F.col("restocked").alias("replenishment_units"), (F.col("restocked") > 0).cast("int").alias("replenishment_flag")))


# ---------------------------------------------------------------- jobs

def _changes_and_counts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    lines, messages, stores, counts = (read_table(spark, source_dir, name)
                                       for name in ("change_lines", "change_messages", "stores", "stock_counts"))
    return I.effective_changes(I.change_log(lines, messages), stores), counts


def store_reorder_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each store must reorder now, and from which supplier."""
    prepare(spark)
    changes, counts = _changes_and_counts(spark, source_dir)
    return reorder_list(I.current_inventory(I.latest_counts(counts), changes), read_table(spark, source_dir, "products"))


def store_transfer_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which units to move between stores now, before anything is reordered."""
    prepare(spark)
    changes, counts = _changes_and_counts(spark, source_dir)
    return transfer_plan(I.current_inventory(I.latest_counts(counts), changes), read_table(spark, source_dir, "products"))


def inventory_loss_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock losses per store and department, to direct loss prevention."""
    prepare(spark)
    changes, counts = _changes_and_counts(spark, source_dir)
    return loss_report(changes, I.count_reconciliation(counts, changes), read_table(spark, source_dir, "products"))


def store_shelf_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily shelf panel and publish it as ``store_shelf_panel`` for the shelf alerts."""
    prepare(spark)
    changes, counts = _changes_and_counts(spark, source_dir)
    return write_table(shelf_panel(changes, counts, read_table(spark, source_dir, "products")), "store_shelf_panel")
