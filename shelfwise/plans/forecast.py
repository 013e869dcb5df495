"""Next-day store sales: a regression forest on recent daily totals.

Daily sales per store come from the shelf panel (repeated rows once, NULL as
0). Features are the store's totals over its previous 1, 2 and 7 rows and the
weekday. The model trains on dates before the validation period, is checked
on the validation period (a store with fewer than 10 validation rows uses its
last 10 training rows instead), and forecasts the days around an as-of date
beside the actual totals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.shelf import panel
from shelfwise.operators.publish import write_table
from shelfwise.session import prepare
from shelfwise.sources.tables import read_table

# Half-open periods: training before VALIDATION_START, validation up to FORECAST_START.
VALIDATION_START = "2026-04-01"
FORECAST_START = "2026-06-20"
FORECAST_END = "2026-06-30"
AS_OF = "2026-06-25"
MIN_VALIDATION_ROWS = 10
TREES = 300
LAGS = (1, 2, 7)
FEATURES = [f"prev_{k}" for k in LAGS] + ["weekday"]


def daily_store_sales(daily: DataFrame) -> DataFrame:
    """Total sales per store and date, with trailing totals as features."""
    totals = panel(daily).groupBy("store_id", "date").agg(F.sum("sales").cast("double").alias("actual"))
    w = Window.partitionBy("store_id").orderBy("date")
    feats = {f"prev_{k}": F.sum("actual").over(w.rowsBetween(-k, -1)) for k in LAGS}
    feats["weekday"] = F.dayofweek("date").cast("double")
    return totals.withColumns(feats)


def split_periods(df: DataFrame) -> DataFrame:
    """Label rows train / validation / forecast by the half-open periods; stores
    with too few validation rows validate on their last training rows."""
    d = F.col("date")
    period = (F.when(d < F.lit(VALIDATION_START).cast("date"), "train")
              .when(d < F.lit(FORECAST_START).cast("date"), "validation")
              .when(d <= F.lit(FORECAST_END).cast("date"), "forecast"))
    df = df.withColumn("period", period)
    n_valid = F.count_if(F.col("period") == "validation").over(Window.partitionBy("store_id"))
    recent = F.row_number().over(Window.partitionBy("store_id", "period").orderBy(F.col("date").desc()))
    df = df.withColumns({"_nv": n_valid, "_recent": recent})
    fallback = (F.col("_nv") < MIN_VALIDATION_ROWS) & (F.col("period") == "train") & (F.col("_recent") <= 10)
    return df.withColumn("check", F.when(F.col("_nv") < MIN_VALIDATION_ROWS, fallback).otherwise(F.col("period") == "validation")).drop(
        "_nv", "_recent")


def fit_forest(train: DataFrame, trees: int = TREES, seed: int = 5):
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    rf = RandomForestRegressor(labelCol="actual", featuresCol="features", numTrees=trees, maxDepth=8, seed=seed)
    return Pipeline(stages=[asm, rf]).fit(train)


def store_forecast(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(forecast rows for the days around the as-of date, validation RMSE report)."""
    data = split_periods(daily_store_sales(daily)).cache()
    usable = data.filter(F.col("prev_7").isNotNull())
    model = fit_forest(usable.filter(F.col("period") == "train"))
    scored = model.transform(data)
    means = data.filter(F.col("period") == "train").groupBy("store_id").agg(F.avg("actual").alias("train_mean"))
    checked = scored.filter("check").join(means, "store_id")
    report = checked.agg(
        F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("actual") - F.col("train_mean")) ** 2)).alias("mean_rmse"))
    out = scored.filter(F.col("period") == "forecast").select(
        F.col("store_id").cast("bigint"), "date", "actual", F.col("prediction").cast("double"))
    return out, report


def store_sales_forecast_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast store sales; the model's and the mean's error on the validation period are
    kept in table ``store_sales_forecast_quality``."""
    prepare(spark)
    out, report = store_forecast(read_table(spark, source_dir, "daily_stock"))
    write_table(report, "store_sales_forecast_quality")
    return out
