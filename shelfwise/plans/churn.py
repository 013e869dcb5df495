"""Shopper churn: examples, classifier sweep, voting ensembles and evaluation.

A shopper churned when their last order came 30 or more days after the one
before it. Behaviour in earlier ("prior") orders gives the features. Several
MLlib classifier families are trained, the best of each kept, and their
predictions combined by vote thresholds and by strict majority.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import evaluation as E
from shelfwise.operators.publish import newest_models, save_models, write_table
from shelfwise.operators.relational import hash_unit, safe_ratio
from shelfwise.session import prepare
from shelfwise.sources.tables import read_table

# A last order this many days or more after the previous one counts as churn.
CHURN_GAP_DAYS = 30
FEATURES = ["orders", "mean_gap", "last_gap", "mean_lines", "reorder_share"]
LABEL = "churn"
# Share of shoppers held out for validation.
VALIDATION_SHARE = 0.10
# Name that the best model of each family is saved under.
MODELS = "churn"


def churn_examples(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per shopper with prior orders and a last (train or test) order."""
    lines = lines.select("order_id", "product_id", "add_to_cart_order", "reordered").distinct()
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("reordered").alias("reordered_lines"))
    prior = orders.filter(F.col("eval_set") == "prior").join(per_order, "order_id", "left")
    stats = prior.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.avg("days_since_prior_order"), F.lit(0.0)).alias("mean_gap"),
        F.coalesce(F.max_by("days_since_prior_order", "order_number"), F.lit(0.0)).alias("last_gap"),
        F.avg(F.coalesce(F.col("lines"), F.lit(0))).alias("mean_lines"),
        F.coalesce(safe_ratio(F.sum("reordered_lines"), F.sum("lines")), F.lit(0.0)).alias("reorder_share"))
    last = (orders.filter(F.col("eval_set").isin("train", "test"))
            .groupBy("user_id").agg(F.max_by("days_since_prior_order", "order_number").alias("last_order_gap")))
    out = stats.join(last, "user_id")
    churned = F.col("last_order_gap") >= CHURN_GAP_DAYS
    out = out.withColumn("churn_string", F.when(churned, "Yes").otherwise("No"))
    return out.select(F.col("user_id").cast("bigint"), F.col("orders").cast("bigint"),
                      F.col("mean_gap").cast("double"), F.col("last_gap").cast("double"),
                      F.col("mean_lines").cast("double"), F.col("reorder_share").cast("double"), "churn_string",
                      F.when(F.col("churn_string") == "Yes", 1).otherwise(0).alias(LABEL))


# Fixed rules standing in for saved member models, each voting 1 for churn:
# (feature, comparison, threshold).
RULE_MEMBERS = {
    "p1": ("orders", "<", 6),
    "p2": ("mean_gap", ">", 14),
    "p3": ("reorder_share", "<", 0.4),
    "p4": ("mean_lines", "<", 8),
    "p5": ("last_gap", ">=", 20),
}
_COMPARE = {"<": lambda c, v: c < v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v}


def rule(name: str) -> F.Column:
    col, op, value = RULE_MEMBERS[name]
    return _COMPARE[op](F.col(col), F.lit(value))


def vote(preds: list[str], at_least: int) -> F.Column:
    """1 when at least ``at_least`` of the members predict 1."""
    total = sum((F.col(p) for p in preds), F.lit(0))
    return F.when(total >= at_least, 1).otherwise(0)


def majority(preds: list[str]) -> F.Column:
    """Strict majority: ``n // 2 + 1`` votes, so ties lose."""
    return vote(preds, len(preds) // 2 + 1)


def ensemble_votes(examples: DataFrame) -> DataFrame:
    m = list(RULE_MEMBERS)
    out = examples.select("user_id", *[F.when(rule(n), 1).otherwise(0).alias(n) for n in RULE_MEMBERS])
    return out.select("user_id", *m, sum((F.col(p) for p in m), F.lit(0)).cast("int").alias("votes"),
                      vote(m, 4).alias("all_4_of_5"), vote(m[:4], 3).alias("top4_3_of_4"),
                      vote(m[:3], 2).alias("top3_2_of_3"), vote(m[:2], 1).alias("top2_1_of_2"),
                      majority(m).alias("majority"))


def _rule_long(examples: DataFrame) -> DataFrame:
    votes = ensemble_votes(examples).join(examples.select("user_id", LABEL), "user_id")
    models = {p: (p, p) for p in RULE_MEMBERS}
    models["majority"] = ("majority", F.col("votes") / len(RULE_MEMBERS))
    return E.long_predictions(votes, LABEL, models)


def with_validation_split(examples: DataFrame) -> DataFrame:
    u = hash_unit(F.col("user_id"), F.lit("churn-split"))
    return examples.withColumn("split", F.when(u < VALIDATION_SHARE, "validation").otherwise("train"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def family_trials() -> dict[str, list]:
    """Settings tried per classifier family."""
    return {
        "decision_tree": [DecisionTreeClassifier(labelCol=LABEL, maxDepth=d, seed=1) for d in (3, 5, 8)],
        "logistic_regression": [LogisticRegression(labelCol=LABEL, regParam=r, maxIter=100) for r in (0.0, 0.01, 0.1)],
        "random_forest": [RandomForestClassifier(labelCol=LABEL, numTrees=n, maxDepth=5, seed=1) for n in (20, 50)],
        "boosted_trees": [GBTClassifier(labelCol=LABEL, maxIter=n, maxDepth=3, seed=1) for n in (20, 50)],
    }


def _macro_f1(scored: DataFrame) -> tuple[float, float]:
    long = E.long_predictions(scored, LABEL, {"m": ("prediction", "prediction")})
    row = E.class_scores(long).first()
    return float(row.f1), float(row.accuracy)


def classifier_sweep(spark: SparkSession, examples: DataFrame, source_dir: str) -> DataFrame:
    """Train every family's settings, keep each family's best trial by validation F1
    (ties: the earlier trial) and save them with this report as the models of ``source_dir``."""
    data = with_validation_split(examples).cache()
    train = data.filter(F.col("split") == "train")
    valid = data.filter(F.col("split") == "validation")
    rows, chosen = [], {}
    for family, trials in family_trials().items():
        best = None
        for i, est in enumerate(trials, start=1):
            model = Pipeline(stages=[_assembler(), est]).fit(train)
            f1, acc = _macro_f1(model.transform(valid))
            if best is None or f1 > best[1]:
                best = (i, f1, acc, model)
        chosen[family] = best[3]
        rows.append((family, len(trials), best[0], best[1], best[2]))
    data.unpersist()
    report = spark.createDataFrame(rows, "family string, trials int, best_trial int, f1 double, accuracy double")
    save_models(spark, MODELS, source_dir, {**chosen, "report": report.write})
    return report


def churn_ensemble(spark: SparkSession, examples: DataFrame, source_dir: str) -> DataFrame:
    """Score held-out shoppers with each family's model saved for ``source_dir``, combine by votes,
    store the predictions and evaluate members and ensembles."""
    saved = newest_models(spark, MODELS, source_dir)
    sweep = spark.read.parquet(posixpath.join(saved, "report"))
    ranked = [r.family for r in sweep.orderBy(F.col("f1").desc(), F.col("family")).collect()]
    valid = with_validation_split(examples).filter(F.col("split") == "validation")
    scored = valid.select("user_id", LABEL, *FEATURES)
    for family in ranked:
        model = PipelineModel.load(posixpath.join(saved, family))
        scored = model.transform(scored).withColumn(family, F.col("prediction").cast("int")).drop(
            "features", "prediction", "rawPrediction", "probability")
    rules = {
        "all_4": (ranked, 4), "top4_3_of_4": (ranked, 3), "top3_2_of_3": (ranked[:3], 2),
        "top2_1_of_2": (ranked[:2], 1), "majority": (ranked, len(ranked) // 2 + 1),
    }
    for name, (members, k) in rules.items():
        scored = scored.withColumn(name, vote(members, k))
    stored = write_table(scored.select("user_id", LABEL, *ranked, *rules), "churn_predictions")
    stored = stored.withColumns({f"{n}_score": sum((F.col(m) for m in ms), F.lit(0)) / len(ms)
                                 for n, (ms, _) in rules.items()})
    models = {f: (f, f) for f in ranked}
    models.update({n: (n, f"{n}_score") for n in rules})
    return E.classification_metrics(E.long_predictions(stored, LABEL, models))


# ---------------------------------------------------------------- jobs

def _examples(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_examples(read_table(spark, source_dir, "baskets"), read_table(spark, source_dir, "basket_lines"))


def churn_examples_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return _examples(spark, source_dir)


def ensemble_votes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return ensemble_votes(_examples(spark, source_dir))


def confusion_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return E.confusion_matrix(_rule_long(_examples(spark, source_dir)))


def classification_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return E.classification_metrics(_rule_long(_examples(spark, source_dir)))


def classifier_sweep_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return classifier_sweep(spark, _examples(spark, source_dir), source_dir)


def churn_ensemble_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine the saved churn models; they are trained first only where there are none."""
    prepare(spark)
    examples = _examples(spark, source_dir)
    if newest_models(spark, MODELS, source_dir) is not None:
        return churn_ensemble(spark, examples, source_dir)
    # Training and scoring share the examples; what is returned reads the stored predictions.
    examples = examples.cache()
    classifier_sweep(spark, examples, source_dir)
    out = churn_ensemble(spark, examples, source_dir)
    examples.unpersist()
    return out
