"""Out-of-stock and on-shelf availability alerts from a daily shelf panel.

The panel (``daily_stock``) has one row per store, sku and day. A series is a
(store_id, sku) pair taken in date order; missing days are not filled, so "the
previous row" is the previous present day. The book on-hand figure drifts from
true stock, so the jobs estimate real stock, derive safety stock from typical
pre-replenishment levels and sales velocity, and flag:

* out-of-stock: low stock and a pipeline too small or overdue,
* zero sales: an improbably long run of days without sales,
* phantom stock: book movements sales and deliveries cannot explain,
* off sales: sales falling away from their smoothed forecast.

Every step is a window column over the same series partitioning, so the whole
chain costs one shuffle of the panel (plus the small lead-time table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import series as S
from shelfwise.operators.publish import write_table
from shelfwise.session import checkpoint_root, prepare
from shelfwise.sources.tables import read_table

KEYS = ("store_id", "sku")
ORDER = "date"
# Phantom movements are flagged above this multiple of average daily sales.
PHANTOM_MULTIPLE = 5
# Trailing window, in rows before the current one, for stock and velocity means.
HISTORY_ROWS = 90
# Zero-sales runs are flagged below this probability.
ZERO_SALES_P = 0.05
# Smoothing weights: the latest sale and the previous forecast.
SMOOTHING_ALPHA = 0.8
SMOOTHING_KEEP = 0.2
# Rows the off-sales shortfall must have grown over, and its minimum relative size.
OFF_SALES_ROWS = 4
OFF_SALES_THRESHOLD = 0.20


def series_partitions(spark: SparkSession) -> int:
    """Partitions for the series chain: the session's shuffle partition count.

    Given explicitly so adaptive execution keeps them apart: the chain runs
    grouped pandas passes, which should spread over all cores even when the
    panel is small.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def panel(daily: DataFrame) -> DataFrame:
    """Deduplicated panel, hash-partitioned by series; NULL sales count as 0.

    Partitioning by series first lets the dedupe and every later window reuse
    one shuffle.
    """
    out = daily.repartition(series_partitions(daily.sparkSession), *KEYS).dropDuplicates([*KEYS, ORDER])
    return out.withColumn("store_id", F.col("store_id").cast("bigint")).withColumn(
        "sku", F.col("sku").cast("bigint")).withColumn(
        "sales", F.coalesce(F.col("total_sales_units"), F.lit(0)).cast("int"))


def with_phantom(p: DataFrame) -> DataFrame:
    """Unexplained movement of the book figure and its flag, on raw values."""
    on_hand = F.col("on_hand_inventory_units")
    repl = F.col("replenishment_units")
    start = F.coalesce(F.lag(on_hand).over(S.ordered(KEYS, ORDER)), on_hand + F.col("sales") - repl)
    phantom = (start + repl - F.col("sales") - F.coalesce(on_hand, F.lit(0))).cast("bigint")
    p = p.withColumns({
        "phantom_units": phantom,
        "running_avg_sales": F.avg(F.col("sales").cast("double")).over(S.running(KEYS, ORDER)),
    })
    flag = (F.col("phantom_units") != 0) & (F.abs(F.col("phantom_units")) > PHANTOM_MULTIPLE * F.col("running_avg_sales"))
    return p.withColumn("phantom_flag", F.when(flag, 1).otherwise(0))


def with_clean(p: DataFrame) -> DataFrame:
    """Values the stock calculations use: on-hand floored at 0, replenishment only
    on flagged days, phantom units NULL as 0."""
    on_hand = F.col("on_hand_inventory_units")
    return p.withColumns({
        "on_hand": F.when(on_hand < 0, F.lit(0)).otherwise(on_hand).cast("int"),
        "clean_replenishment": F.when(F.col("replenishment_flag") == 1, F.col("replenishment_units"))
        .otherwise(F.lit(0)).cast("int"),
        "clean_phantom": F.coalesce(F.col("phantom_units"), F.lit(0)).cast("bigint"),
    })


def _series_arrays(p: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per series holding its rows as a date-sorted array of structs.

    The panel is already hash-partitioned by series, so this aggregate adds no
    shuffle, and a series holds one row per day.
    """
    other = [c for c in p.columns if c not in (*KEYS, ORDER)]
    rows = F.sort_array(F.collect_list(F.struct(ORDER, *other))).alias("_rows")
    return p.groupBy(*KEYS).agg(rows), other


def _rows_with(g: DataFrame, other: list[str], added: dict[str, str]) -> DataFrame:
    """Back to one row per day, with the per-series arrays in ``added`` as columns."""
    zipped = F.arrays_zip(F.col("_rows"), *[F.col(c) for c in added])
    out = g.select(*KEYS, F.inline(zipped))
    return out.select(*KEYS, *[F.col(f"_rows.{c}").alias(c) for c in (ORDER, *other)],
                      *[F.col(c).cast(t).alias(name) for c, (name, t) in
                        zip(added, [(n, t) for n, t in added.values()])])


def _clamped(rows: F.Column) -> F.Column:
    """Estimated stock per row: 0 on the first row, then
    min(max(previous + replenishment - sales - phantom, 0), on_hand)."""
    init = F.struct(F.lit(0.0).alias("x"), F.array().cast("array<double>").alias("out"), F.lit(0).alias("n"))

    def step(acc, r):
        cap = F.coalesce(r["on_hand"].cast("double"), F.lit(float("inf")))
        moved = acc["x"] + r["clean_replenishment"] - r["sales"] - r["clean_phantom"]
        x = F.when(acc["n"] == 0, F.lit(0.0)).otherwise(F.least(F.greatest(moved, F.lit(0.0)), cap))
        return F.struct(x.alias("x"), F.array_append(acc["out"], x).alias("out"), (acc["n"] + 1).alias("n"))

    return F.aggregate(rows, init, step)["out"]


def _smoothed(rows: F.Column) -> F.Column:
    """In-sample smoothed sales per row: f[1] = level0, f[t] = 0.8 y[t-1] + 0.2 f[t-1],
    level0 the intercept of the least-squares line through the first 10 points
    (the first value for shorter series)."""
    y = F.transform(rows, lambda r: r["sales"].cast("double"))
    first = F.slice(y, 1, 10)
    mean = F.aggregate(first, F.lit(0.0), lambda a, v: a + v) / 10
    tmean = 5.5
    stt = F.aggregate(F.transform(first, lambda v, i: (i + 1 - tmean) * (i + 1 - tmean)), F.lit(0.0),
                      lambda a, v: a + v)
    sty = F.aggregate(F.transform(first, lambda v, i: (i + 1 - tmean) * (v - mean)), F.lit(0.0),
                      lambda a, v: a + v)
    level0 = F.when(F.size(y) >= 10, mean - (sty / stt) * tmean).otherwise(F.element_at(y, 1))
    init = F.struct(F.lit(0.0).alias("f"), F.lit(0.0).alias("y"), F.array().cast("array<double>").alias("out"),
                    F.lit(0).alias("n"))

    def step(acc, v):
        f = F.when(acc["n"] == 0, level0).otherwise(SMOOTHING_ALPHA * acc["y"] + SMOOTHING_KEEP * acc["f"])
        return F.struct(f.alias("f"), v.alias("y"), F.array_append(acc["out"], f).alias("out"),
                        (acc["n"] + 1).alias("n"))

    return F.aggregate(y, init, step)["out"]


def with_estimate(p: DataFrame) -> DataFrame:
    """Estimated true stock: a recurrence clamped between 0 and the book on-hand,
    starting from 0 on the first row of each series."""
    g, other = _series_arrays(p)
    g = g.withColumn("_est", _clamped(F.col("_rows")))
    return _rows_with(g, other, {"_est": ("estimated_on_hand", "bigint")})


def with_expected_stock(p: DataFrame) -> DataFrame:
    """Typical stock just before replenishment over the trailing window, carried forward."""
    flag = F.col("replenishment_flag")
    prior = F.when(flag == 1, F.coalesce(F.lag("estimated_on_hand").over(S.ordered(KEYS, ORDER)), F.lit(0))
                   ).otherwise(F.lit(0))
    win = S.trailing(KEYS, ORDER, HISTORY_ROWS)
    p = p.withColumn("_prior", prior)
    r = F.sum("_prior").over(win).cast("double") / (F.sum(flag).over(win) + 1)
    p = p.withColumn("_r", r)
    keep = F.when((flag == 1) & (F.col("_r") != 0), F.col("_r"))
    return p.withColumn("min_expected_stock",
                        F.coalesce(S.forward_fill(keep, KEYS, ORDER), F.lit(0.0))).drop("_prior", "_r")


def with_velocity(p: DataFrame) -> DataFrame:
    return p.withColumn("daily_sales_units",
                        F.avg(F.col("sales").cast("double")).over(S.trailing(KEYS, ORDER, HISTORY_ROWS)))


def lead_time_table(lead_times: DataFrame) -> DataFrame:
    """One row per series with its three lead times and the shortest of them."""
    lt = lead_times.dropDuplicates(list(KEYS))
    return lt.select(
        F.col("store_id").cast("bigint"), F.col("sku").cast("bigint"),
        F.least("lead_time_in_dc", "lead_time_in_transit", "lead_time_on_order").cast("int").alias("min_lead_time"),
        F.col("lead_time_in_dc").cast("int"), F.col("lead_time_in_transit").cast("int"),
        F.col("lead_time_on_order").cast("int"))


def with_safety_stock(p: DataFrame, leads: DataFrame) -> DataFrame:
    """Lower of expected stock and velocity x lead time on replenishment days."""
    p = p.join(leads, list(KEYS), "left")
    v = F.col("daily_sales_units") * F.col("min_lead_time")
    s = F.when(F.col("min_expected_stock") < v, F.col("min_expected_stock")).otherwise(v)
    s = F.when(F.col("replenishment_flag") != 1, F.lit(0.0)).otherwise(s)
    s = F.coalesce(s, F.lit(0.0))
    return p.withColumn("safety_stock", F.when(s == 0, F.col("min_expected_stock")).otherwise(s))


def with_supply_alerts(p: DataFrame) -> DataFrame:
    pipeline = (F.col("units_on_order").cast("bigint") + F.col("units_in_transit") + F.col("units_in_dc"))
    p = p.withColumn("pipeline_units", pipeline)
    low = F.col("estimated_on_hand") <= F.col("safety_stock")
    gap = F.col("safety_stock") - F.col("estimated_on_hand")
    short = low & (F.col("pipeline_units") != 0) & (F.col("pipeline_units") < gap)
    return p.withColumns({
        "low_stock": F.when(low, 1).otherwise(0),
        "short_pipeline": F.when(short, 1).otherwise(0),
    })


def with_lead_time_alert(p: DataFrame) -> DataFrame:
    """Flag days when a covered low-stock episode's lead time has run out."""
    covered = ((F.col("low_stock") == 1) & (F.col("pipeline_units") != 0)
               & (F.col("pipeline_units") >= F.col("safety_stock") - F.col("estimated_on_hand")))
    longest = F.greatest(F.coalesce("lead_time_in_dc", F.lit(0)), F.coalesce("lead_time_in_transit", F.lit(0)),
                         F.coalesce("lead_time_on_order", F.lit(0))) + 1
    p = p.withColumn("lead_time", F.when(covered, longest).cast("int"))
    before = S.earlier(KEYS, ORDER)
    p = p.withColumns({
        "lead_date": F.max(F.when(F.col("lead_time").isNotNull(), F.col(ORDER))).over(before),
        "prev_lead_time": F.max("lead_time").over(before).cast("int"),
    })
    overdue = (F.col("lead_time").isNull()
               & ((F.col("prev_lead_time") - F.datediff(F.col(ORDER), F.col("lead_date"))) <= 0))
    return p.withColumn("overdue", F.when(overdue, 1).otherwise(0))


def with_zero_sales(p: DataFrame) -> DataFrame:
    zero = F.col("sales") == 0
    p = p.withColumns({
        "days": F.count(F.lit(1)).over(S.whole(KEYS)),
        "zero_days": F.sum(F.when(zero, 1).otherwise(0)).over(S.whole(KEYS)).cast("bigint"),
        "streak": S.streak(zero, KEYS, ORDER),
    })
    p = p.withColumn("zero_rate", F.col("zero_days") / F.col("days"))
    p = p.withColumn("probability", F.pow(F.col("zero_rate"), F.col("streak")))
    return p.withColumn("zero_sales_flag", F.when(F.col("probability") < ZERO_SALES_P, 1).otherwise(0))


def with_forecast(p: DataFrame) -> DataFrame:
    """In-sample exponentially smoothed sales, seeded by a 10-point line fit."""
    g, other = _series_arrays(p)
    g = g.withColumn("_fc", _smoothed(F.col("_rows")))
    out = _rows_with(g, other, {"_fc": ("forecast_raw", "double")})
    return out.withColumn("forecast", F.round("forecast_raw", 0).cast("int"))


def with_off_sales(p: DataFrame) -> DataFrame:
    """Flag a shortfall against forecast that grew over four rows and is sizeable."""
    w = S.ordered(KEYS, ORDER)
    d = F.col("forecast") - F.col("sales")
    p = p.withColumn("_d", d)
    lags = [F.lag("_d", k).over(w) for k in range(1, OFF_SALES_ROWS)]
    rising = F.lit(True)
    prev = F.col("_d")
    for lg in lags:
        rising = rising & (prev > lg)
        prev = lg
    rising = F.coalesce(rising, F.lit(False))
    win = S.trailing(KEYS, ORDER, OFF_SALES_ROWS - 1)
    avg_f = F.avg(F.col("forecast").cast("double")).over(win)
    avg_s = F.avg(F.col("sales").cast("double")).over(win)
    p = p.withColumns({"_rising": rising, "_avg_f": avg_f, "_avg_s": avg_s})
    deviation = F.coalesce(F.try_divide(F.col("_avg_f") - F.col("_avg_s"), F.col("_avg_f") + 1), F.lit(0.0))
    p = p.withColumn("deviation", deviation)
    flag = F.col("_rising") & (F.col("deviation") > OFF_SALES_THRESHOLD)
    return p.withColumn("off_sales_flag", F.when(flag, 1).otherwise(0)).drop("_d", "_rising", "_avg_f", "_avg_s")


# ---------------------------------------------------------------- chains

def with_estimate_and_forecast(p: DataFrame) -> DataFrame:
    """Both per-series recurrences over one collected array per series."""
    g, other = _series_arrays(p)
    g = g.withColumns({"_est": _clamped(F.col("_rows")), "_fc": _smoothed(F.col("_rows"))})
    out = _rows_with(g, other, {"_est": ("estimated_on_hand", "bigint"), "_fc": ("forecast_raw", "double")})
    return out.withColumn("forecast", F.round("forecast_raw", 0).cast("int"))


def stock_chain(daily: DataFrame, lead_times: DataFrame | None = None, forecast: bool = False) -> DataFrame:
    """Panel with phantom, clean, estimate, expected stock and velocity columns;
    with ``lead_times`` also safety stock, supply and lead-time alerts; with
    ``forecast`` also the smoothed sales forecast (same grouped pass)."""
    cleaned = with_clean(with_phantom(panel(daily)))
    p = with_estimate_and_forecast(cleaned) if forecast else with_estimate(cleaned)
    p = with_velocity(with_expected_stock(p))
    if lead_times is None:
        return p
    return with_lead_time_alert(with_supply_alerts(with_safety_stock(p, lead_time_table(lead_times))))


def out_of_stock_alerts(daily: DataFrame, lead_times: DataFrame, forecast: bool = False) -> DataFrame:
    p = with_zero_sales(stock_chain(daily, lead_times, forecast))
    oos = (F.col("low_stock") == 1) & ((F.col("short_pipeline") == 1) | (F.col("overdue") == 1))
    return p.withColumn("oos_alert", F.when(oos, 1).otherwise(0))


OOS_COLUMNS = ["store_id", "sku", "date", "product_category", "total_sales_units", "daily_sales_units",
               "oos_alert", "zero_sales_flag", "phantom_units", "phantom_flag"]


def _oos_select(p: DataFrame) -> DataFrame:
    return p.select("store_id", "sku", "date", "product_category",
                    F.col("sales").alias("total_sales_units"), "daily_sales_units", F.col("oos_alert").cast("int"),
                    F.col("zero_sales_flag").cast("int"), "phantom_units", F.col("phantom_flag").cast("int"))


def store_alert_rates(daily: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Series-days per store and month carrying each alert, to rank stores."""
    p = with_off_sales(out_of_stock_alerts(daily, lead_times, forecast=True))
    p = p.withColumn("month", F.trunc("date", "month"))
    flags = ["oos_alert", "zero_sales_flag", "phantom_flag", "off_sales_flag"]
    anyf = F.greatest(*[F.col(f) for f in flags])
    out = p.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("series_days"),
        *[F.sum(F.col(f)).cast("bigint").alias(n) for f, n in zip(
            flags, ["oos_days", "zero_sales_days", "phantom_days", "off_sales_days"])],
        F.sum(anyf).alias("_any"))
    return out.select("store_id", "month", "series_days", "oos_days", "zero_sales_days", "phantom_days",
                      "off_sales_days", (F.col("_any") / F.col("series_days")).alias("any_alert_share"))


# Daily flags that make up an episode, with the column that counts each.
EPISODE_FLAGS = {"oos_alert": "oos_days", "zero_sales_flag": "zero_sales_days", "phantom_flag": "phantom_days",
                 "off_sales_flag": "off_sales_days"}


def alert_episodes(flagged: DataFrame) -> DataFrame:
    """Runs of alerted days per series: first and last day, days by kind, sales lost
    against the usual pace, and whether the run still lasts.

    All days of a run have the same number of quiet days before them, which tells runs apart.
    """
    alerted = F.greatest(*[F.col(f) for f in EPISODE_FLAGS]) == 1
    rows = flagged.withColumns({
        "_alerted": alerted, "_quiet": F.count_if(~alerted).over(S.running(KEYS, ORDER)), "_last": F.max(ORDER).over(S.whole(KEYS))})
    lost = F.greatest(F.col("daily_sales_units") - F.col("sales"), F.lit(0.0))
    return rows.filter("_alerted").groupBy(*KEYS, "_quiet").agg(
        F.min(ORDER).alias("start_date"), F.max(ORDER).alias("end_date"), F.count(F.lit(1)).alias("alert_days"),
        *[F.sum(f).cast("bigint").alias(days) for f, days in EPISODE_FLAGS.items()],
        F.sum(lost).alias("lost_units"), (F.max(ORDER) == F.max("_last")).cast("int").alias("is_open")).drop("_quiet")


# ---------------------------------------------------------------- jobs

def _daily(spark, source_dir):
    return read_table(spark, source_dir, "daily_stock")


def _leads(spark, source_dir):
    return read_table(spark, source_dir, "lead_times")


def phantom_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_phantom(panel(_daily(spark, source_dir)))
    return p.select("store_id", "sku", "date", "phantom_units", "running_avg_sales",
                    F.col("phantom_flag").cast("int"))


def clean_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_clean(with_phantom(panel(_daily(spark, source_dir))))
    return p.select("store_id", "sku", "date", "product_category", F.col("sales").alias("total_sales_units"),
                    "on_hand", F.col("clean_replenishment").alias("replenishment_units"),
                    F.col("replenishment_flag").cast("int"), F.col("units_on_order").cast("int"),
                    F.col("units_in_transit").cast("int"), F.col("units_in_dc").cast("int"),
                    F.col("clean_phantom").alias("phantom_units"))


def estimated_on_hand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_estimate(with_clean(with_phantom(panel(_daily(spark, source_dir)))))
    return p.select("store_id", "sku", "date", "estimated_on_hand")


def expected_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_expected_stock(with_estimate(with_clean(with_phantom(panel(_daily(spark, source_dir))))))
    return p.select("store_id", "sku", "date", "min_expected_stock")


def sales_velocity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return with_velocity(panel(_daily(spark, source_dir))).select("store_id", "sku", "date", "daily_sales_units")


def min_lead_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return lead_time_table(_leads(spark, source_dir))


def safety_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_safety_stock(stock_chain(_daily(spark, source_dir)), lead_time_table(_leads(spark, source_dir)))
    return p.select("store_id", "sku", "date", "safety_stock")


def supply_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = stock_chain(_daily(spark, source_dir), _leads(spark, source_dir))
    return p.select("store_id", "sku", "date", "pipeline_units", F.col("low_stock").cast("int"),
                    F.col("short_pipeline").cast("int"))


def lead_time_alert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = stock_chain(_daily(spark, source_dir), _leads(spark, source_dir))
    return p.select("store_id", "sku", "date", "lead_time", "lead_date", "prev_lead_time",
                    F.col("overdue").cast("int"))


def out_of_stock_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily out-of-stock, zero-sales and phantom flags; overwrites the alerts table."""
    prepare(spark)
    alerts = _oos_select(out_of_stock_alerts(_daily(spark, source_dir), _leads(spark, source_dir)))
    return write_table(alerts, "flagged_inventory")


def zero_sales_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = panel(_daily(spark, source_dir))
    out = p.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("days"),
                               F.sum(F.when(F.col("sales") == 0, 1).otherwise(0)).cast("bigint").alias("zero_days"))
    return out.withColumn("zero_rate", F.col("zero_days") / F.col("days"))


def zero_sales_streak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = panel(_daily(spark, source_dir))
    return p.select("store_id", "sku", "date", S.streak(F.col("sales") == 0, KEYS, ORDER).alias("streak"))


def zero_sales_alert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_zero_sales(panel(_daily(spark, source_dir)))
    return p.select("store_id", "sku", "date", "zero_rate", "streak", "probability",
                    F.col("zero_sales_flag").cast("int"))


def sales_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_forecast(panel(_daily(spark, source_dir)))
    return p.select("store_id", "sku", "date", F.col("sales").alias("total_sales_units"), "forecast_raw",
                    "forecast")


def off_sales_alert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    p = with_off_sales(with_forecast(panel(_daily(spark, source_dir))))
    return p.select("store_id", "sku", "date", "forecast", F.col("sales").alias("total_sales_units"),
                    "deviation", F.col("off_sales_flag").cast("int"))


def on_shelf_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast every series, store the forecast table and flag off-sales days."""
    prepare(spark)
    checkpoint_root(spark)
    # Checkpointed so the grouped forecast runs once for both the table and the flags.
    fc = with_forecast(panel(_daily(spark, source_dir))).checkpoint()
    write_table(fc.select("store_id", "sku", "date", "forecast"), "sales_forecast")
    p = with_off_sales(fc)
    return p.select("store_id", "sku", "date", "product_category", F.col("sales").alias("total_sales_units"),
                    "forecast", "deviation", F.col("off_sales_flag").cast("int"))


def store_alert_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return store_alert_rates(_daily(spark, source_dir), _leads(spark, source_dir))


def shelf_alert_episodes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily shelf alerts as episodes, so that staff follow up problems and not single days."""
    prepare(spark)
    return alert_episodes(with_off_sales(out_of_stock_alerts(_daily(spark, source_dir), _leads(spark, source_dir), forecast=True)))


def stockout_days(daily: DataFrame) -> DataFrame:
    """Per series: days when the estimated shelf stock is 0 although the book
    on-hand shows units -- stock-outs the book hides -- and their share of days."""
    p = with_estimate(with_clean(with_phantom(panel(daily))))
    hidden = (F.col("estimated_on_hand") == 0) & (F.col("on_hand") > 0)
    out = p.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("days"),
                               F.count_if(hidden).alias("hidden_stockout_days"))
    return out.withColumn("hidden_stockout_share", F.col("hidden_stockout_days") / F.col("days"))


def shelf_stockout_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return stockout_days(_daily(spark, source_dir))
