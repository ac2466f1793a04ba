"""Evaluation of flag and capacity predictions, grouped so one job scores every run and model.

Classification metrics are derived from nine confusion counts per group.  The counts
come from one combining aggregation with nine conditional counts, so the rows are
shuffled once (partially aggregated) and every metric afterwards works on a table of one
row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadflex.functions.values import finite_or_null

CLASSES = (-1, 0, 1)
GROUP = ("run_id", "model")


def _name(c: int) -> str:
    return {-1: "m1", 0: "z", 1: "p1"}[c]


def _cell(a: int, p: int) -> str:
    return f"_c_{_name(a)}_{_name(p)}"


def latest_predictions(pred: DataFrame, key: Sequence[str] = ("run_id", "model", "meter_id", "ts")) -> DataFrame:
    """One prediction per key: the latest ``predicted_at``, ties to the larger ``prediction_id``."""
    cols = [c for c in pred.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("predicted_at", "prediction_id"))
    return pred.groupBy(*key).agg(best.alias("_b")).select(*key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def scored_rows(pred: DataFrame, curated: DataFrame) -> DataFrame:
    """Latest predictions joined to curated actuals on (meter_id, ts); intervals without actuals drop.

    The key is unique on the curated side, so the join cannot fan out or skew; the
    prediction's own site column is replaced by the curated one.
    """
    latest = latest_predictions(pred).drop("site")
    actual = curated.select("meter_id", "ts", "site", "dr_flag", "dr_capacity_kw")
    return latest.join(actual, ["meter_id", "ts"])


def confusion_counts(scored: DataFrame, by: Sequence[str] = GROUP, actual: str = "dr_flag",
                     predicted: str = "pred_flag") -> DataFrame:
    """One row per group with the nine cells ``_c_<actual>_<predicted>`` (rows with both labels)."""
    rows = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    a, p = F.col(actual), F.col(predicted)
    return rows.groupBy(*by).agg(*[F.count_if((a == x) & (p == y)).alias(_cell(x, y))
                                   for x in CLASSES for y in CLASSES])


def confusion_matrix(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Nine (actual, predicted, n_rows) rows per group, zeros included."""
    cells = [F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(_cell(x, y)).alias("n_rows"))
             for x in CLASSES for y in CLASSES]
    return counts.select(*by, F.explode(F.array(*cells)).alias("_m")).select(*by, "_m.*")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 for 0/0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _class_parts(c: int) -> dict[str, Column]:
    tp = F.col(_cell(c, c))
    fn = sum((F.col(_cell(c, y)) for y in CLASSES if y != c), F.lit(0))
    fp = sum((F.col(_cell(x, c)) for x in CLASSES if x != c), F.lit(0))
    total = sum((F.col(_cell(x, y)) for x in CLASSES for y in CLASSES), F.lit(0))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    return {"tp": tp, "fn": fn, "fp": fp, "tn": total - tp - fn - fp, "support": tp + fn,
            "predicted": tp + fp, "precision": precision, "recall": recall, "f1": f1, "total": total}


def classification_metrics(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Accuracy; macro (÷3), micro and support-weighted precision, recall and F1."""
    parts = {c: _class_parts(c) for c in CLASSES}
    total = parts[0]["total"]
    correct = sum((parts[c]["tp"] for c in CLASSES), F.lit(0))
    out = {"accuracy": _ratio(correct, total)}
    for m, key in (("precision", "precision"), ("recall", "recall"), ("f1_score", "f1")):
        out[f"{m}_macro"] = sum((parts[c][key] for c in CLASSES), F.lit(0.0)) / F.lit(3.0)
    tp = correct
    fp = sum((parts[c]["fp"] for c in CLASSES), F.lit(0))
    fn = sum((parts[c]["fn"] for c in CLASSES), F.lit(0))
    p_micro, r_micro = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    out["precision_micro"] = p_micro
    out["recall_micro"] = r_micro
    out["f1_score_micro"] = _ratio(2 * p_micro * r_micro, p_micro + r_micro)
    for m, key in (("precision", "precision"), ("recall", "recall"), ("f1_score", "f1")):
        out[f"{m}_weighted"] = _ratio(sum((parts[c][key] * parts[c]["support"] for c in CLASSES), F.lit(0.0)),
                                      total)
    return counts.select(*by, *[v.alias(k) for k, v in out.items()])


def per_class_metrics(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Support, precision, recall and F1 of each class per group."""
    cells = []
    for c in CLASSES:
        p = _class_parts(c)
        cells.append(F.struct(F.lit(c).alias("dr_flag"), p["support"].cast("long").alias("support"),
                              p["precision"].alias("precision"), p["recall"].alias("recall"),
                              p["f1"].alias("f1_score")))
    return counts.select(*by, F.explode(F.array(*cells)).alias("_m")).select(*by, "_m.*")


def predicted_class_counts(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Actual and predicted rows of each class per group."""
    cells = []
    for c in CLASSES:
        p = _class_parts(c)
        cells.append(F.struct(F.lit(c).alias("dr_flag"), p["support"].cast("long").alias("n_actual"),
                              p["predicted"].cast("long").alias("n_predicted")))
    return counts.select(*by, F.explode(F.array(*cells)).alias("_m")).select(*by, "_m.*")


def geometric_mean(counts: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """``gmean``: sqrt(mean sensitivity · mean specificity) over classes seen as actual or
    predicted; ``gmean_recall``: geometric mean of recalls of classes seen as actual."""
    parts = {c: _class_parts(c) for c in CLASSES}
    seen = {c: (parts[c]["support"] + parts[c]["predicted"]) > 0 for c in CLASSES}
    actual_seen = {c: parts[c]["support"] > 0 for c in CLASSES}
    n_seen = sum((seen[c].cast("int") for c in CLASSES), F.lit(0))
    sens = sum((F.when(seen[c], _ratio(parts[c]["tp"], parts[c]["tp"] + parts[c]["fn"])).otherwise(0.0)
                for c in CLASSES), F.lit(0.0)) / n_seen
    spec = sum((F.when(seen[c], _ratio(parts[c]["tn"], parts[c]["tn"] + parts[c]["fp"])).otherwise(0.0)
                for c in CLASSES), F.lit(0.0)) / n_seen
    n_actual = sum((actual_seen[c].cast("int") for c in CLASSES), F.lit(0))
    log_recall = sum((F.when(actual_seen[c], F.log(parts[c]["recall"])).otherwise(0.0) for c in CLASSES),
                     F.lit(0.0))
    any_zero = sum((F.when(actual_seen[c] & (parts[c]["recall"] == 0), 1).otherwise(0) for c in CLASSES),
                   F.lit(0)) > 0
    gmean_recall = F.when(any_zero, F.lit(0.0)).otherwise(F.exp(log_recall / n_actual))
    return counts.select(*by, F.sqrt(sens * spec).alias("gmean"), gmean_recall.alias("gmean_recall"))


def regression_metrics(scored: DataFrame, by: Sequence[str] = GROUP, actual: str = "dr_capacity_kw",
                       predicted: str = "pred_capacity_kw") -> DataFrame:
    """n_rows, MAE, RMSE and CV-RMSE (100·RMSE over |mean of non-zero actuals|)."""
    rows = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    e = F.col(actual) - F.col(predicted)
    a = F.col(actual)
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(e)).alias("mae"),
                                F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.when(a != 0, a)).alias("_nzmean"))
    cv = F.when(F.col("_nzmean").isNotNull() & (F.col("_nzmean") != 0),
                F.lit(100.0) * F.col("rmse") / F.abs(F.col("_nzmean")))
    return agg.select(*by, "n_rows", "mae", "rmse", cv.alias("cv_rmse"))


def site_power_sums(curated: DataFrame, power: str = "power_kw") -> DataFrame:
    """Per site: min, max, sum and count of non-zero finite power (poolable over sites)."""
    p = finite_or_null(power)
    nz = F.when(p != 0, p)
    return curated.groupBy("site").agg(F.min(nz).alias("_lo"), F.max(nz).alias("_hi"),
                                       F.sum(nz).alias("_sum"), F.count(nz).alias("_n"))


def normalized_errors(scored: DataFrame, curated: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """MAE and RMSE as percent of the pooled non-zero power range and mean of the group's sites."""
    reg = regression_metrics(scored, by)
    rows = scored.where(F.col("dr_capacity_kw").isNotNull() & F.col("pred_capacity_kw").isNotNull())
    group_sites = rows.select(*by, "site").distinct()
    pooled = (group_sites.join(site_power_sums(curated), "site")
                         .groupBy(*by).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
                                           F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    stats = pooled.select(*by, F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0.0)).alias("_range"),
                          F.coalesce(F.try_divide(F.col("_sum"), F.col("_n").cast("double")),
                                     F.lit(0.0)).alias("_mean"))
    out = reg.join(stats, list(by), "left")
    rng, mean = F.col("_range"), F.col("_mean")
    return out.select(*by,
                      F.when(rng > 0, 100.0 * F.col("mae") / rng).alias("nmae_range"),
                      F.when(rng > 0, 100.0 * F.col("rmse") / rng).alias("nrmse_range"),
                      F.when(mean > 0, 100.0 * F.col("mae") / mean).alias("nmae_mean"),
                      F.when(mean > 0, 100.0 * F.col("rmse") / mean).alias("nrmse_mean"))


def long_metrics(df: DataFrame, by: Sequence[str], task: str, rename: dict[str, str] | None = None,
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns to (task, metric, value), dropping null values."""
    rename = rename or {}
    metrics = [c for c in df.columns if c not in by and c not in exclude]
    renamed = df.select(*by, *[F.col(c).cast("double").alias(rename.get(c, c)) for c in metrics])
    long = renamed.unpivot(list(by), [rename.get(c, c) for c in metrics], "metric", "value")
    return long.where(F.col("value").isNotNull()).select(*by, F.lit(task).alias("task"), "metric", "value")


def combined_metrics(scored: DataFrame, curated: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Classification and regression metrics of every group in one long table."""
    counts = confusion_counts(scored, by)
    cls = classification_metrics(counts, by).join(geometric_mean(counts, by).drop("gmean_recall"), list(by))
    reg = regression_metrics(scored, by).join(normalized_errors(scored, curated, by), list(by))
    return long_metrics(cls, by, "classification", {"gmean": "geometric_mean_score"}).unionByName(
        long_metrics(reg, by, "regression", exclude=("n_rows",)))


def residuals(scored: DataFrame) -> DataFrame:
    return scored.select("run_id", "model", "meter_id", "ts",
                         (F.col("dr_capacity_kw") - F.col("pred_capacity_kw")).alias("residual"))
