"""Reports over the long metrics table: leaderboards, summaries, cross-site comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIMARY = {"classification": ("f1_score_macro", False, "geometric_mean_score"),
           "regression": ("mae", True, "rmse")}
RUN_SCOPE_TASK = ["run_id", "scope", "task"]


def validation(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("split") == "validation")


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models per run, scope and task by the task's primary validation metric.

    Classification ranks by macro F1 descending, regression by MAE ascending; ties go to
    the model name.  A group holds one row per model, so the ranking window is small.
    """
    v = validation(metrics)
    task, metric = F.col("task"), F.col("metric")
    primary = F.when(task == "classification", metric == PRIMARY["classification"][0]) \
               .when(task == "regression", metric == PRIMARY["regression"][0]).otherwise(F.lit(False))
    secondary = F.when(task == "classification", metric == PRIMARY["classification"][2]) \
                 .when(task == "regression", metric == PRIMARY["regression"][2]).otherwise(F.lit(False))
    per_model = v.groupBy(*RUN_SCOPE_TASK, "model").agg(
        F.max(F.when(primary, F.col("value"))).alias("score"),
        F.max(F.when(secondary, F.col("value"))).alias("secondary"))
    ranked = per_model.where(F.col("score").isNotNull())
    order = F.when(F.col("task") == "regression", F.col("score")).otherwise(-F.col("score"))
    w = Window.partitionBy(*RUN_SCOPE_TASK).orderBy(order, F.col("model"))
    return ranked.select(*RUN_SCOPE_TASK, F.row_number().over(w).cast("int").alias("rank"), "model", "score",
                         "secondary")


def summary_report(metrics: DataFrame) -> DataFrame:
    """Every metric name of a run, scope and task for every model of it; missing values 0.

    The grid per group is its model list times its metric-name list, both bounded by the
    fixed sets of models and metric names, not by the data volume.
    """
    v = validation(metrics)
    names = v.groupBy(*RUN_SCOPE_TASK).agg(F.collect_set("model").alias("_models"),
                                           F.collect_set("metric").alias("_metrics"))
    grid = names.select(*RUN_SCOPE_TASK, F.explode("_models").alias("model"), "_metrics") \
                .select(*RUN_SCOPE_TASK, "model", F.explode("_metrics").alias("metric"))
    values = v.groupBy(*RUN_SCOPE_TASK, "model", "metric").agg(F.max("value").alias("_value"))
    return (grid.join(values, [*RUN_SCOPE_TASK, "model", "metric"], "left")
                .select(*RUN_SCOPE_TASK, "model", "metric", F.coalesce("_value", F.lit(0.0)).alias("value")))


def cross_site_comparison(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Validation accuracy, macro F1 and G-mean in percent, MAE and RMSE per run, site and model,
    for site-specific runs."""
    site_runs = runs.where(F.col("mode") == "site-specific").select("run_id")
    v = validation(metrics).join(site_runs, "run_id", "left_semi")

    def pick(task: str, metric: str, scale: float = 1.0) -> F.Column:
        return F.max(F.when((F.col("task") == task) & (F.col("metric") == metric), F.col("value") * scale))

    return v.groupBy("run_id", "scope", "model").agg(
        pick("classification", "accuracy", 100.0).alias("accuracy_pct"),
        pick("classification", "f1_score_macro", 100.0).alias("f1_macro_pct"),
        pick("classification", "geometric_mean_score", 100.0).alias("gmean_pct"),
        pick("regression", "mae").alias("mae"), pick("regression", "rmse").alias("rmse"))


RECONCILED = {"classification": ("f1_score_macro", "accuracy"), "regression": ("mae", "rmse")}


def metrics_reconciliation(metrics: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Reported validation scores next to scores recomputed from predictions, and their difference.

    ``recomputed`` is long: (run_id, model, metric, value).
    """
    wanted = [m for ms in RECONCILED.values() for m in ms]
    cond = F.lit(False)
    for task, ms in RECONCILED.items():
        cond = cond | ((F.col("task") == task) & F.col("metric").isin(*ms))
    reported = validation(metrics).where(cond).select("run_id", "model", "metric", F.col("value").alias("reported"))
    again = recomputed.where(F.col("metric").isin(*wanted)).select(
        "run_id", "model", "metric", F.col("value").alias("recomputed"))
    out = reported.join(again, ["run_id", "model", "metric"])
    return out.withColumn("diff", F.col("reported") - F.col("recomputed"))
