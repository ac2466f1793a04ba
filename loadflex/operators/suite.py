"""One training suite over a prepared scope: select, resample, weight, fit, ensemble and score.

A scope is one site, or several sites pooled, with a ``split`` column from the time
split.  The suite picks the most important features, oversamples the flag training rows
if the run asks for a sampler, fits the four presets for each task with their class or
rarity weights, adds the probability-vote and error-weighted ensembles and the two-stage
cascade, and scores every model on the training rows and the validation rows.  Metrics
come back as one long table (run, scope, task, model, split, metric, value), the layout
of the stored metric documents, so fresh and stored scores compare directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadflex.operators import ensembles, metrics, models
from loadflex.operators import resampling as rs
from loadflex.operators.runs import OPTIONS, SAMPLERS, TASKS
from loadflex.operators.splits import TRAIN, VALIDATION
from loadflex.operators.weights import (balanced_weights, effective_number_weights, majority_ratio_weights,
                                        quantile_bin_weights)

PRESET_NAMES = ("tree_a", "tree_b", "tree_c", "tree_d")
ENSEMBLE, CASCADE = "ensemble", "cascade"
KEYS = ("site", "meter_id", "ts")
METRIC_COLUMNS = ["run_id", "scope", "task", "model", "split", "metric", "value"]
# Class weights of each preset's flag model; "effective" falls back to "balanced" when
# the run turns advanced weights off.
CLASS_WEIGHTS = {"tree_a": "balanced", "tree_b": "effective", "tree_c": "majority", "tree_d": "balanced"}
# Oversamplers a run may name, each returning original plus synthetic rows with lineage.
OVERSAMPLERS = {"smote": rs.smote, "adasyn": rs.adasyn, "smote_enn": rs.smote_enn,
                "borderline_smote": rs.borderline_smote, "svm_smote": rs.svm_smote,
                "kmeans_smote": rs.kmeans_smote, "smote_tomek": rs.smote_tomek}


@dataclass
class SuiteConfig:
    """Options of one training run (unset options are on, as in the run table)."""
    tasks: tuple[str, ...] = TASKS
    sampler: str = "none"
    n_features: int = models.TOP_FEATURES
    use_advanced_weights: bool = True
    use_ensemble: bool = True
    use_cascade: bool = True
    feature_selection: bool = True
    validation_size: float = 0.2
    max_rounds: int | None = None

    def __post_init__(self):
        tasks = tuple(dict.fromkeys(self.tasks))
        if not tasks:
            raise ValueError("a run needs at least one task")
        unknown = [t for t in tasks if t not in TASKS]
        if unknown:
            raise ValueError(f"unknown task(s) {unknown}; use {list(TASKS)}")
        if self.sampler not in SAMPLERS:
            raise ValueError(f"unknown sampler {self.sampler!r}; use one of {list(SAMPLERS)}")
        self.tasks = tasks

    @classmethod
    def from_row(cls, row, max_rounds: int | None = None) -> "SuiteConfig":
        """Options of a ``run_configs`` row; ``max_rounds`` further caps the run's own limit."""
        limit = row["max_rounds"]
        if max_rounds is not None:
            limit = min(limit, max_rounds) if limit is not None else max_rounds
        opts = {o: (True if row[o] is None else bool(row[o])) for o in OPTIONS}
        return cls(tasks=tuple(row["tasks"]), sampler=row["sampler"], n_features=int(row["n_features"]),
                   validation_size=float(row["validation_size"]), max_rounds=limit, **opts)


@dataclass
class SuiteResult:
    features: list[str]
    models: dict = field(default_factory=dict)
    metrics: DataFrame | None = None


def oversample(train: DataFrame, method: str, features: Sequence[str]) -> DataFrame:
    """Flag training rows after oversampling, with every feature.

    The sampler searches neighbours among the three measures; each synthetic row then
    takes every feature as seed + t·(neighbour − seed), with the seed, neighbour and step
    t the sampler drew.  Original rows keep their values; cleaning samplers may drop some.
    """
    base = train.select(*KEYS, "dr_flag", *rs.FEATURES)
    out = OVERSAMPLERS[method](base, with_ids=True)
    feats = [f for f in features if f not in rs.FEATURES]
    seeds = train.select("site", F.col("meter_id").alias("_src_meter"), F.col("ts").alias("_src_ts"),
                         *[F.col(f).alias(f"_x_{f}") for f in feats])
    partners = train.select("site", F.col("meter_id").alias("_nbr_meter"), F.col("ts").alias("_nbr_ts"),
                            *[F.col(f).alias(f"_y_{f}") for f in feats])
    joined = out.join(seeds, ["site", "_src_meter", "_src_ts"]).join(partners, ["site", "_nbr_meter", "_nbr_ts"],
                                                                    "left")
    t = F.col("_t")
    values = {f: F.when(t.isNull(), F.col(f"_x_{f}")).otherwise(F.col(f"_x_{f}") + t * (F.col(f"_y_{f}")
                                                                                          - F.col(f"_x_{f}")))
              for f in feats}
    return joined.select(*KEYS, "dr_flag", *rs.FEATURES, *[v.cast("double").alias(f) for f, v in values.items()],
                         "is_synthetic")


def _class_weights(rows: DataFrame, preset: str, advanced: bool) -> DataFrame:
    kind = CLASS_WEIGHTS[preset]
    if kind == "effective" and advanced:
        return effective_number_weights(rows, by=()).select("dr_flag", "weight")
    if kind == "majority":
        return majority_ratio_weights(rows, by=()).select("dr_flag", "weight")
    return balanced_weights(rows, by=()).select("dr_flag", "weight")


def _flag_scores(model, rows: DataFrame, name: str, split: str) -> DataFrame:
    return model.transform(rows).select(*KEYS, "dr_flag", "pred_flag", *ensembles.PROBABILITIES,
                                        F.lit(name).alias("model"), F.lit(split).alias("split"))


def _capacity_scores(model, rows: DataFrame, name: str, split: str) -> DataFrame:
    return model.transform(rows).select(*KEYS, "dr_capacity_kw", "pred_capacity_kw", F.lit(name).alias("model"),
                                        F.lit(split).alias("split"))


def _classification_table(scored: DataFrame) -> DataFrame:
    by = ("model", "split")
    counts = metrics.confusion_counts(scored, by)
    cls = metrics.classification_metrics(counts, by).join(metrics.geometric_mean(counts, by).drop("gmean_recall"),
                                                          list(by))
    return metrics.long_metrics(cls, by, "classification", {"gmean": "geometric_mean_score"})


def _regression_table(scored: DataFrame, power_rows: DataFrame) -> DataFrame:
    by = ("model", "split")
    reg = metrics.regression_metrics(scored, by).join(metrics.normalized_errors(scored, power_rows, by), list(by))
    return metrics.long_metrics(reg, by, "regression", exclude=("n_rows",))


def train_suite(prepared: DataFrame, config: SuiteConfig, run_id: int = 0, scope: str = "scope") -> SuiteResult:
    """Fit and score every model of one scope (``prepared`` should be materialised once)."""
    names = models_feature_names(prepared)
    train = prepared.where(F.col("split") == TRAIN)
    validation = prepared.where(F.col("split") == VALIDATION)
    if config.feature_selection:
        top = models.select_top_features(train, names, config.n_features)
        names = [r["feature"] for r in top.orderBy("rank").collect()]
    result = SuiteResult(features=names)
    tables = []
    rounds = config.max_rounds
    if "classification" in config.tasks:
        rows = train.where(F.col("dr_flag").isNotNull())
        fit_rows = rows
        if config.sampler != "none":
            fit_rows = oversample(rows, config.sampler, names).checkpoint(eager=True)

        # The cascade's second stage learns from training events only; without any there is
        # nothing to learn, and the scope reports no cascade.
        cascade = config.use_cascade and not rows.where(F.col("dr_flag") != 0).isEmpty()
        weights = {p: _class_weights(fit_rows, p, config.use_advanced_weights) for p in PRESET_NAMES}
        fitted = models.fit_flag_models(fit_rows, names, validation, weights, cascade, rounds)
        two_stage = fitted.pop(CASCADE, None)
        scored = None
        for name, model in fitted.items():
            result.models[("classification", name)] = model
            part = _flag_scores(model, rows, name, TRAIN).unionByName(_flag_scores(model, validation, name, VALIDATION))
            scored = part if scored is None else scored.unionByName(part)
        scored = scored.checkpoint(eager=True)
        if config.use_ensemble:
            members = ensembles.MEMBERS
            val = scored.where(F.col("split") == VALIDATION).withColumn("run_id", F.lit(run_id))
            f1 = (_classification_table(val.where(F.col("model").isin(*members)))
                  .where(F.col("metric") == "f1_score_macro")
                  .select(F.lit(run_id).alias("run_id"), "model", F.col("value").alias("f1_score_macro")))
            vote = ensembles.soft_vote(val, f1, members)
            actual = validation.select(*KEYS, "dr_flag")
            voted = vote.join(actual, ["meter_id", "ts"]).select(
                *KEYS, "dr_flag", "pred_flag", *ensembles.PROBABILITIES, F.lit(ENSEMBLE).alias("model"),
                F.lit(VALIDATION).alias("split"))
            scored = scored.unionByName(voted)
        if two_stage:
            result.models[("classification", CASCADE)] = two_stage
            scored = scored.unionByName(_flag_scores(two_stage, validation, CASCADE, VALIDATION))
        tables.append(_classification_table(scored))
    if "regression" in config.tasks:
        rows = train.where(F.col("dr_capacity_kw").isNotNull())
        weighted = quantile_bin_weights(rows, by=()) if config.use_advanced_weights else rows
        weight = "weight" if config.use_advanced_weights else None
        if config.use_advanced_weights:
            weighted = weighted.checkpoint(eager=True)

        fitted = models.fit_capacity_models(weighted, names, validation, PRESET_NAMES, rounds, weight)
        scored = None
        for name, model in fitted.items():
            result.models[("regression", name)] = model
            part = _capacity_scores(model, rows, name, TRAIN).unionByName(
                _capacity_scores(model, validation, name, VALIDATION))
            scored = part if scored is None else scored.unionByName(part)
        scored = scored.checkpoint(eager=True)
        if config.use_ensemble:
            members = ensembles.MEMBERS
            val = scored.where(F.col("split") == VALIDATION).withColumn("run_id", F.lit(run_id))
            mae = (metrics.regression_metrics(val.where(F.col("model").isin(*members)), ("run_id", "model"))
                   .select("run_id", "model", "mae"))
            blend = ensembles.blend_regressors(val, mae, members)
            actual = validation.select(*KEYS, "dr_capacity_kw")
            blended = blend.join(actual, ["meter_id", "ts"]).select(
                *KEYS, "dr_capacity_kw", "pred_capacity_kw", F.lit(ENSEMBLE).alias("model"),
                F.lit(VALIDATION).alias("split"))
            scored = scored.unionByName(blended)
        tables.append(_regression_table(scored, prepared.select("site", "power_kw")))
    table = tables[0]
    for t in tables[1:]:
        table = table.unionByName(t)
    result.metrics = table.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(scope).alias("scope"),
                                  "task", "model", "split", "metric", "value")
    return result


def models_feature_names(prepared: DataFrame) -> list[str]:
    """Feature columns of a prepared scope, in feature-table order."""
    from loadflex.operators.features import feature_columns

    return feature_columns(prepared.columns)
