"""Curation of raw meter readings into one clean series row per (meter_id, ts).

Raw loads repeat rows, re-load intervals with corrected values, carry several spellings
of the release tag, older-release copies, padded site names and NaN values.  Curation:

1. normalises the version tag and drops other releases;
2. drops rows whose ``dr_flag`` is set but not one of -1, 0, +1 (these two kinds of
   rejected rows form the quarantine);
3. trims ``site`` and turns NaN into NULL in every double column;
4. keeps one reading per (meter_id, ts): latest ``loaded_at``, then larger ``power_kw``,
   then larger ``dr_capacity_kw``, NULL losing both times.

Step 4 is an aggregation rather than a ranking window: it combines map-side, and a key never
holds more than a handful of loads, so a hot site cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadflex.functions.values import CURRENT_VERSION, nan_to_null, normalized_version
from loadflex.session import ensure_checkpoint_dir, new_output_dir
from loadflex.sources.tables import read_table

KEY = ["meter_id", "ts"]
MEASURES = ["temp_c", "ghi_wm2", "power_kw"]
TARGETS = ["dr_flag", "dr_capacity_kw"]
VALID_FLAGS = (-1, 0, 1)

CURATED_TRAINING_COLUMNS = ["site", "meter_id", "ts", *MEASURES, *TARGETS, "loaded_at"]
CURATED_SCORING_COLUMNS = ["site", "meter_id", "ts", *MEASURES, "loaded_at"]

CURATED_TRAINING_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("ghi_wm2", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
    T.StructField("dr_flag", T.IntegerType()),
    T.StructField("dr_capacity_kw", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
CURATED_SCORING_SCHEMA = T.StructType(
    [f for f in CURATED_TRAINING_SCHEMA.fields if f.name not in TARGETS])


def _has_targets(df: DataFrame) -> bool:
    return all(t in df.columns for t in TARGETS)


def rejection_reason(df: DataFrame) -> F.Column:
    """'other_version', else 'bad_flag', else NULL for a row curation accepts."""
    reason = F.when(normalized_version("version") != F.lit(CURRENT_VERSION), F.lit("other_version"))
    if "dr_flag" in df.columns:
        reason = reason.when(F.col("dr_flag").isNotNull() & ~F.col("dr_flag").isin(*VALID_FLAGS),
                             F.lit("bad_flag"))
    return reason


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass the version and flag rules, cleaned but not yet de-duplicated."""
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    kept = raw.where(rejection_reason(raw).isNull())
    return kept.withColumns({"site": F.trim("site"), **{c: nan_to_null(c) for c in doubles}})


def winning_load_order(df: DataFrame) -> F.Column:
    """Ordering key of competing loads of one interval; the greatest one wins.

    NULL measures lose explicitly (the boolean comes first), so the rule does not rest on
    how a particular engine orders NULL inside structs.  Remaining fields only make the
    choice deterministic between otherwise tied copies.
    """
    parts = [F.col("loaded_at")]
    for c in ("power_kw", "dr_capacity_kw", "temp_c", "ghi_wm2", "dr_flag"):
        if c in df.columns:
            parts += [F.col(c).isNotNull().alias(f"has_{c}"), F.col(c)]
    parts.append(F.col("site"))
    return F.struct(*parts)


def latest_per_interval(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (meter_id, ts): the load that wins by :func:`winning_load_order`.

    The ordering key holds every value of a reading, so the greatest key is the reading and
    values are not shuffled a second time beside it.
    """
    best = F.max(winning_load_order(df)).alias("_best")
    return df.groupBy(*KEY).agg(best).select(*[F.col(c) if c in KEY else F.col(f"_best.{c}") for c in columns])


def curate(raw: DataFrame) -> DataFrame:
    """Curated readings of a raw training or scoring load (lazy; nothing is written)."""
    columns = CURATED_TRAINING_COLUMNS if _has_targets(raw) else CURATED_SCORING_COLUMNS
    return latest_per_interval(accepted_rows(raw), columns)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that curation rejects, values as loaded, with the reason."""
    cols = ["site", "meter_id", "ts", "power_kw"]
    if "dr_flag" in raw.columns:
        cols.append("dr_flag")
    reason = rejection_reason(raw)
    out = raw.where(reason.isNotNull()).select(*cols, "version", "loaded_at", reason.alias("reason"))
    if "dr_flag" not in raw.columns:
        out = out.withColumn("dr_flag", F.lit(None).cast("int"))
    return out.select("site", "meter_id", "ts", "power_kw", "dr_flag", "version", "loaded_at", "reason")


def curated_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated labelled readings, computed lazily from the raw ``meter_training`` table."""
    return curate(read_table(spark, tables_dir, "meter_training"))


def stored_training(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Curated labelled readings, or some of their columns, stored for jobs that read them more than once."""
    ensure_checkpoint_dir(spark)
    return curated_training(spark, tables_dir).select(*columns or "*").checkpoint()


def curated_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated unlabelled readings, computed lazily from the raw ``meter_scoring`` table."""
    return curate(read_table(spark, tables_dir, "meter_scoring"))


def write_curated(curated: DataFrame, path: str) -> None:
    """Write a curated table partitioned by site, sorted so files carry tight key ranges.

    A site's rows are brought together first, so that not every task writes a file for every
    site; a large site is split over several tasks.
    """
    (curated.hint("rebalance", F.col("site")).sortWithinPartitions("site", "meter_id", "ts")
            .write.mode("errorifexists").partitionBy("site").parquet(path))


def read_curated(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read a curated table written by :func:`write_curated` (site read back as a string)."""
    schema = CURATED_TRAINING_SCHEMA if labelled else CURATED_SCORING_SCHEMA
    columns = CURATED_TRAINING_COLUMNS if labelled else CURATED_SCORING_COLUMNS
    return spark.read.schema(schema).parquet(path).select(*columns)


def ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Curate ``raw`` into ``<out_dir>/curated`` and its rejects into ``<out_dir>/quarantine``.

    Returns the two tables read back from storage, so later steps start from the written
    files rather than the raw lineage.
    """
    labelled = _has_targets(raw)
    write_curated(curate(raw), f"{out_dir}/curated")
    rejects = quarantine(raw)
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return (read_curated(spark, f"{out_dir}/curated", labelled),
            spark.read.schema(rejects.schema).parquet(f"{out_dir}/quarantine"))


def ingest_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``meter_training``: write curated and quarantine tables, return the curated one."""
    out_dir = out_dir or new_output_dir(spark, "meter_training")
    curated, _ = ingest(spark, read_table(spark, tables_dir, "meter_training"), out_dir)
    return curated


def ingest_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``meter_scoring`` by the same rules; no target columns are needed."""
    out_dir = out_dir or new_output_dir(spark, "meter_scoring")
    raw = read_table(spark, tables_dir, "meter_scoring")
    write_curated(curate(raw), f"{out_dir}/curated")
    return read_curated(spark, f"{out_dir}/curated", labelled=False)


def quarantined_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected raw training rows to a quarantine folder and return them."""
    out_dir = out_dir or new_output_dir(spark, "meter_quarantine")
    rejects = quarantine(read_table(spark, tables_dir, "meter_training"))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(rejects.schema).parquet(f"{out_dir}/quarantine")


def duplicate_intervals(accepted: DataFrame) -> DataFrame:
    """Intervals whose accepted loads disagree: more than one distinct reading per key.

    ``accepted`` is :func:`accepted_rows` output (NaN already NULL).  NULL equals NULL
    when readings are compared, which ``count(DISTINCT struct)`` gives for free.
    """
    reading = F.struct(*[F.col(c) for c in (*MEASURES, *TARGETS)])
    return (accepted.groupBy(*KEY)
            .agg(F.min("site").alias("site"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(reading).alias("n_distinct"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("n_distinct") > 1)
            .select("meter_id", "ts", "site", "n_rows", "n_distinct", "first_loaded_at", "last_loaded_at"))


# Reference SQL (DuckDB dialect) of the curated training readings, as a CTE chain ending in
# ``curated``; tests run it over the raw table registered as ``meter_training``.
CURATED_TRAINING_SQL = """
accepted AS (
  SELECT trim(site) AS site, meter_id, ts,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(ghi_wm2) THEN NULL ELSE ghi_wm2 END AS ghi_wm2,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
         dr_flag,
         CASE WHEN isnan(dr_capacity_kw) THEN NULL ELSE dr_capacity_kw END AS dr_capacity_kw,
         loaded_at
  FROM meter_training
  WHERE coalesce(lower(trim(version)), '') IN ('', '2', '02', 'v2', '0.2', 'v0.2')
    AND (dr_flag IS NULL OR dr_flag IN (-1, 0, 1))
),
curated AS (
  SELECT site, meter_id, ts, temp_c, ghi_wm2, power_kw, dr_flag, dr_capacity_kw, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY meter_id, ts
      ORDER BY loaded_at DESC, power_kw DESC NULLS LAST, dr_capacity_kw DESC NULLS LAST,
               temp_c DESC NULLS LAST, ghi_wm2 DESC NULLS LAST, dr_flag DESC NULLS LAST,
               site DESC) AS rn
    FROM accepted)
  WHERE rn = 1
)"""

INGEST_METER_TRAINING_SQL = "WITH " + CURATED_TRAINING_SQL + " SELECT * FROM curated"

# Reference SQL of the rejected raw rows.
METER_QUARANTINE_SQL = """
SELECT site, meter_id, ts, power_kw, dr_flag, version, loaded_at,
       CASE WHEN coalesce(lower(trim(version)), '') NOT IN ('', '2', '02', 'v2', '0.2', 'v0.2')
            THEN 'other_version' ELSE 'bad_flag' END AS reason
FROM meter_training
WHERE coalesce(lower(trim(version)), '') NOT IN ('', '2', '02', 'v2', '0.2', 'v0.2')
   OR (dr_flag IS NOT NULL AND dr_flag NOT IN (-1, 0, 1))"""

# Reference SQL of the curated scoring readings.
INGEST_METER_SCORING_SQL = """
WITH accepted AS (
  SELECT trim(site) AS site, meter_id, ts,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(ghi_wm2) THEN NULL ELSE ghi_wm2 END AS ghi_wm2,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
         loaded_at
  FROM meter_scoring
  WHERE coalesce(lower(trim(version)), '') IN ('', '2', '02', 'v2', '0.2', 'v0.2')
)
SELECT site, meter_id, ts, temp_c, ghi_wm2, power_kw, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, ts
    ORDER BY loaded_at DESC, power_kw DESC NULLS LAST, temp_c DESC NULLS LAST,
             ghi_wm2 DESC NULLS LAST, site DESC) AS rn
  FROM accepted)
WHERE rn = 1"""

# Reference SQL of intervals with conflicting accepted loads.
DUPLICATE_INTERVALS_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts, min(site) AS site, count(*) AS n_rows,
       count(DISTINCT (temp_c, ghi_wm2, power_kw, dr_flag, dr_capacity_kw)) AS n_distinct,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM accepted GROUP BY meter_id, ts
HAVING count(DISTINCT (temp_c, ghi_wm2, power_kw, dr_flag, dr_capacity_kw)) > 1"""
