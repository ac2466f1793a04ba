"""Demand-response events as whole runs of intervals: what each one shifted, and which were foreseen.

A run is a series' successive rows with the same non-zero flag, each one interval after the
last.  Series are cut into chunks (see :mod:`loadflex.operators.series`), and a run that
crosses a border takes its start from the chunks before, so no series is one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadflex.functions.values import finite_or_null
from loadflex.operators.metrics import GROUP
from loadflex.operators.ranks import running_counts
from loadflex.operators.series import CHUNK, HALO, carry_from_previous_chunks, chunk_series, series_window
from loadflex.session import ensure_checkpoint_dir

STEP = "INTERVAL 15 MINUTE"
BASELINE_DAYS = 10
DIRECTIONS = (-1, 1)


def flagged_runs(rows: DataFrame, series: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Rows with a non-zero flag, and for each flag ``<flag>_start``, the first ``ts`` of its run.

    (series, ts) is unique in ``rows``.  A gap, a null flag or another flag ends a run.  The
    start is null where that flag is 0 or null.  ``rows`` is read twice, so store it if it is
    costly.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    chunked = chunk_series(rows.withColumn("_series", F.struct(*series)), 1, "_series")
    w = series_window("_series")
    successive = F.lag("ts").over(w) + F.expr(STEP) == F.col("ts")
    begins = {f"_{f}_begin": F.when((F.col(f) != 0) & ~F.coalesce(successive & (F.lag(f).over(w) == F.col(f)), F.lit(False)),
                                    F.col("ts")) for f in flags}
    some = F.greatest(*[F.abs(F.coalesce(f, F.lit(0))) for f in flags], F.lit(0)) > 0
    found = chunked.withColumns(begins).where(~F.col(HALO) & some).checkpoint(eager=True)
    carried = carry_from_previous_chunks(found, list(begins), "_series")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    starts = {f"{f}_start": F.when(F.col(f) != 0, F.coalesce(F.last(f"_{f}_begin", ignorenulls=True).over(upto),
                                                            F.col(f"_prev__{f}_begin"))) for f in flags}
    return found.join(carried, ["_series", CHUNK]).withColumns(starts).select(*rows.columns, *starts)


def with_baseline(readings: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Add ``baseline_kw``: mean power outside events at the same clock time on the ``days`` days before.

    Days are calendar days, so gaps shorten the mean rather than reach further back.  A
    window holds one clock time of one meter: one row a day.
    """
    clock = [F.hour("ts"), F.minute("ts"), F.expr("extract(SECOND FROM ts)")]
    before = (Window.partitionBy("meter_id", *clock).orderBy(F.unix_date(F.to_date("ts"))).rangeBetween(-days, -1))
    return readings.withColumn("baseline_kw", F.avg(F.when(F.col("dr_flag") == 0, F.col("power_kw"))).over(before))


def event_ledger(curated: DataFrame) -> DataFrame:
    """One row per event: its span, reported energy, and energy shifted against the usual load.

    Infinite power counts as missing.  Sums skip nulls, and a sum of nothing is null.
    """
    ensure_checkpoint_dir(curated.sparkSession)
    readings = curated.select("site", "meter_id", "ts", "dr_flag", "dr_capacity_kw",
                              finite_or_null("power_kw").alias("power_kw"))
    rows = flagged_runs(with_baseline(readings).checkpoint(eager=True), ["meter_id"], ["dr_flag"])
    capacity, shifted = F.col("dr_capacity_kw"), F.col("baseline_kw") - F.col("power_kw")
    farthest = F.max(F.when(capacity.isNotNull(), F.struct(F.abs(capacity), capacity.alias("kw"))))
    return rows.groupBy("meter_id", F.col("dr_flag_start").alias("start_ts")).agg(
        (F.max("ts") + F.expr(STEP)).alias("end_ts"), F.min_by("site", "ts").alias("site"),
        F.min("dr_flag").cast("int").alias("direction"), F.count(F.lit(1)).alias("n_intervals"),
        (F.sum(capacity) / 4).alias("reported_kwh"), farthest["kw"].alias("peak_capacity_kw"),
        F.count(shifted).alias("n_measured"), (F.sum(shifted) / 4).alias("measured_kwh"))


def event_detection(scored: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per group and direction: events caught, mean minutes until caught, alarms and false alarms.

    An event is caught by any row predicted in its direction; an alarm, a run of predictions,
    is false if none of its rows lies in an event of that direction.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    rows = (scored.where(F.col("dr_flag").isNotNull() & F.col("pred_flag").isNotNull())
            .select(*by, "meter_id", "ts", "dr_flag", "pred_flag").checkpoint(eager=True))
    runs = flagged_runs(rows, [*by, "meter_id"], ["dr_flag", "pred_flag"])
    hit = F.when(F.col("dr_flag") == F.col("pred_flag"), F.col("ts"))

    def first_hits(flag: str) -> DataFrame:
        return (runs.where(F.col(flag).isin(*DIRECTIONS))
                .groupBy(*by, "meter_id", F.col(flag).alias("direction"), F.col(f"{flag}_start").alias("_start"))
                .agg(F.min(hit).alias("_hit")))

    minutes = F.timestamp_diff("MINUTE", F.col("_start"), F.col("_hit"))
    event = first_hits("dr_flag").select(*by, "direction", F.lit(1).alias("e"), F.col("_hit").isNotNull().cast("int").alias("d"),
                                         minutes.alias("m"), F.lit(0).alias("a"), F.lit(0).alias("f"))
    alarm = first_hits("pred_flag").select(*by, "direction", F.lit(0), F.lit(0), F.lit(None).cast("long"), F.lit(1),
                                           F.col("_hit").isNull().cast("int"))
    none = rows.select(*by).distinct().select(*by, F.explode(F.array(*map(F.lit, DIRECTIONS))), F.lit(0), F.lit(0),
                                              F.lit(None).cast("long"), F.lit(0), F.lit(0))
    return event.union(alarm).union(none).groupBy(*by, F.col("direction").cast("int").alias("direction")).agg(
        F.sum("e").alias("n_events"), F.sum("d").alias("n_detected"), F.avg("m").alias("mean_delay_min"),
        F.sum("a").alias("n_alarms"), F.sum("f").alias("n_false_alarms"))


def event_threshold(scored: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per group: how well ``p_zero`` ranks events, and the cut-off that catches them best.

    Rows with ``p_zero`` at or below a cut-off are alarms.  ``cutoff`` is the value with the
    greatest F1 of alarms against events, the smallest of equals; ``current_f1`` takes the
    predicted flag as alarm instead.  ``average_precision`` is the precision at each value,
    weighted by the events it adds.  Scores of groups without events are null.  Rows are counted
    per value and ranked over ranges of values, so a large group spreads over tasks.
    """
    event, alarm = F.col("dr_flag") != 0, F.coalesce(F.col("pred_flag") != 0, F.lit(False))
    counts = (scored.where(F.col("dr_flag").isNotNull() & F.col("p_zero").isNotNull() & ~F.isnan("p_zero"))
              .groupBy(*by, "p_zero").agg(F.count(F.lit(1)).alias("_n"), F.count_if(event).alias("_events"),
                                          F.count_if(alarm).alias("_flagged"), F.count_if(alarm & event).alias("_caught")))
    ranked = running_counts(counts, by, "p_zero", ["_n", "_events"])
    f1 = 2 * F.col("_events_upto") / (F.col("_n_upto") + F.col("_events_total"))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("p_zero")).alias("_least"), F.col("p_zero").alias("cutoff"),
                          F.col("_n_upto").alias("n_alarms")))
    gains = F.sum(F.col("_events") * F.col("_events_upto") / F.col("_n_upto"))
    totals = ranked.groupBy(*by).agg(F.sum("_n").alias("n_rows"), F.sum("_events").alias("n_events"), gains.alias("_gains"),
                                     best.alias("_best"), F.sum("_flagged").alias("_flagged"), F.sum("_caught").alias("_caught"))
    some = F.col("n_events") > 0
    return totals.select(*by, "n_rows", "n_events", F.when(some, F.col("_gains") / F.col("n_events")).alias("average_precision"),
                         *[F.when(some, F.col(f"_best.{c}")).alias(c) for c in ("cutoff", "n_alarms", "f1")],
                         F.when(some, 2 * F.col("_caught") / (F.col("_flagged") + F.col("n_events"))).alias("current_f1"))
