"""Data-quality jobs: current records, corrections, label and category audits.

Every job is one or two aggregations with map-side partial aggregation, so
the hot site (a tenth of all rows) or the two clean class values (half of all
rows each) are reduced inside each map task before anything is shuffled.
Per-column statistics unpivot the 21 feature columns into
``(column, value)`` cells first and aggregate those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sporecast.columns import CORRECTION_COLUMNS, FEATURE_COLUMNS, NEGATIVE_CLASS, POSITIVE_CLASS
from sporecast.operators.current import latest_with_counts, labelled
from sporecast.operators.vocabulary import unpivot_columns
from sporecast.plans.common import current, table
from sporecast.session import work_path

# A feature column with more distinct values than this is too wide to one-hot encode.
MAX_CATEGORIES = 64


class ColumnTooWide(ValueError):
    """Raised when a feature column has more categories than a vocabulary may hold."""


def dedupe_specimens(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one current record per specimen, with its version and copy counts, and read it back."""
    s = table(spark, folder, "specimens")
    out = latest_with_counts(s, "specimen_id", "recorded_at").select(*s.columns, "versions", "copies")
    output = output or work_path(spark, "current-specimens")
    out.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def specimen_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each resubmitted version of a specimen and the columns it changed against the one before."""
    versions = table(spark, folder, "specimens").dropDuplicates(["specimen_id", "recorded_at"])
    w = Window.partitionBy("specimen_id").orderBy("recorded_at")
    prev = versions.select(
        "specimen_id",
        "recorded_at",
        F.lag("recorded_at").over(w).alias("previous_recorded_at"),
        *[F.col(c) for c in CORRECTION_COLUMNS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CORRECTION_COLUMNS],
    )
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c))
                for c in CORRECTION_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return prev.where(F.col("previous_recorded_at").isNotNull()).select(
        "specimen_id", "recorded_at", "previous_recorded_at", changed.alias("changed_columns")
    )


def observation_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each observation, with its version and copy counts."""
    o = table(spark, folder, "observations")
    return latest_with_counts(o, "obs_id", "sent_at").select(*o.columns, "versions", "copies")


def late_arrival_report(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    """Per day of ``sent_at``: distinct observations, late and early arrivals, worst delay."""
    o = table(spark, folder, "observations").dropDuplicates(["obs_id", "sent_at"])
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")) / F.lit(1e6)
    per_day = o.select(F.to_date("sent_at").alias("day"), delay.alias("delay")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )
    return per_day.withColumn("late_share", F.col("late") / F.col("rows"))


def column_cardinality_report(specimens: DataFrame) -> DataFrame:
    """Width, nulls and suspicious spellings of every feature column of ``specimens``."""
    cells = unpivot_columns(specimens, FEATURE_COLUMNS)
    per_value = cells.groupBy("column_pos", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    listed = v.isNotNull()
    return (
        per_value.groupBy("column_pos", "column_name")
        .agg(
            F.count(F.when(listed, 1)).alias("distinct_values"),
            F.coalesce(F.sum(F.when(~listed, F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.count(F.when(listed & v.rlike(r"^\s*$"), 1)).alias("blank_values"),
            F.count(F.when(listed & v.rlike(r"^\s|\s$"), 1)).alias("padded_values"),
            F.count(F.when(listed & v.rlike(r"[^\x00-\x7F]"), 1)).alias("non_ascii_values"),
        )
        .select(
            "column_name",
            F.col("column_pos").cast("int"),
            "distinct_values",
            "nulls",
            "blank_values",
            "padded_values",
            "non_ascii_values",
            (F.col("distinct_values") > MAX_CATEGORIES).alias("too_wide"),
        )
    )


def column_cardinality_guard(spark: SparkSession, folder: str, fail: bool = True) -> DataFrame:
    """Check current specimens' feature columns before fitting; fail when one is too wide.

    The report has 21 rows, so it is computed once and checked on the driver.
    """
    report = column_cardinality_report(current(spark, folder)).orderBy("column_pos")
    rows = report.collect()
    wide = [r["column_name"] for r in rows if r["too_wide"]]
    if fail and wide:
        raise ColumnTooWide(f"columns with more than {MAX_CATEGORIES} categories: {', '.join(wide)}")
    return spark.createDataFrame(rows, report.schema)


def class_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw class spelling over all specimen rows: rows, distinct specimens, clean flag."""
    s = table(spark, folder, "specimens")
    return s.groupBy("class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("specimen_id").alias("specimens"),
    ).withColumn("clean", F.coalesce(F.col("class").isin(POSITIVE_CLASS, NEGATIVE_CLASS), F.lit(False)))


def label_distribution_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, missing and other class labels of current specimens per site."""
    c = F.col("class")
    other = c.isNotNull() & ~c.isin(POSITIVE_CLASS, NEGATIVE_CLASS)
    return current(spark, folder).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(c == POSITIVE_CLASS, 1)).alias("edible"),
        F.count(F.when(c == NEGATIVE_CLASS, 1)).alias("poisonous"),
        F.count(F.when(c.isNull(), 1)).alias("missing"),
        F.count(F.when(other, 1)).alias("other"),
        F.count_distinct(F.when(other, c)).alias("distinct_other"),
    )


def category_class_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Edible and poisonous counts of every feature category among cleanly labelled current rows."""
    rows = labelled(current(spark, folder))
    cells = unpivot_columns(rows, FEATURE_COLUMNS, keep=["label"])
    return (
        cells.groupBy("column_name", "value")
        .agg(
            F.count(F.when(F.col("label") == 1.0, 1)).alias("edible"),
            F.count(F.when(F.col("label") == 0.0, 1)).alias("poisonous"),
        )
        .withColumn("edible_share", F.col("edible") / (F.col("edible") + F.col("poisonous")))
    )


# Reference statements (DuckDB dialect) stating what the jobs above return,
# over the tables registered as views under their own names.

CURRENT_SPECIMENS_WITH_COUNTS_SQL = """
WITH counts AS (
  SELECT specimen_id, COUNT(DISTINCT recorded_at)::INT AS versions, COUNT(*)::INT AS copies
  FROM specimens GROUP BY specimen_id
), latest AS (
  SELECT * FROM specimens
  QUALIFY ROW_NUMBER() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) = 1
)
SELECT latest.*, counts.versions, counts.copies FROM latest JOIN counts USING (specimen_id)
"""

SPECIMEN_CHANGES_SQL = (
    """
WITH versions AS (
  SELECT * FROM specimens
  QUALIFY ROW_NUMBER() OVER (PARTITION BY specimen_id, recorded_at) = 1
), paired AS (
  SELECT v.*, LAG(v) OVER (PARTITION BY specimen_id ORDER BY recorded_at) AS prev FROM versions v
)
SELECT specimen_id, recorded_at, prev.recorded_at AS previous_recorded_at,
  list_filter(["""
    + ", ".join(f"CASE WHEN \"{c}\" IS DISTINCT FROM prev.\"{c}\" THEN '{c}' END" for c in CORRECTION_COLUMNS)
    + """], lambda x: x IS NOT NULL) AS changed_columns
FROM paired WHERE prev IS NOT NULL
"""
)

NEWEST_OBSERVATIONS_SQL = """
WITH counts AS (
  SELECT obs_id, COUNT(DISTINCT sent_at)::INT AS versions, COUNT(*)::INT AS copies
  FROM observations GROUP BY obs_id
), latest AS (
  SELECT * FROM observations
  QUALIFY ROW_NUMBER() OVER (PARTITION BY obs_id ORDER BY sent_at DESC) = 1
)
SELECT latest.*, counts.versions, counts.copies FROM latest JOIN counts USING (obs_id)
"""

DAILY_LATE_ARRIVALS_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id, sent_at) sent_at, received_at FROM observations),
d AS (
  SELECT CAST(sent_at AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay
  FROM o
)
SELECT day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 3600) AS late,
       COUNT(*) FILTER (WHERE delay < 0) AS early, MAX(delay)::DOUBLE AS max_delay_seconds,
       COUNT(*) FILTER (WHERE delay > 3600) / COUNT(*) AS late_share
FROM d GROUP BY day
"""

CLASS_SPELLINGS_SQL = """
SELECT "class", COUNT(*) AS rows, COUNT(DISTINCT specimen_id) AS specimens,
       COALESCE("class" IN ('e', 'p'), FALSE) AS clean
FROM specimens GROUP BY "class"
"""

_CURRENT_SQL = """
current AS (
  SELECT * FROM specimens
  QUALIFY ROW_NUMBER() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) = 1
)"""

SITE_LABEL_COUNTS_SQL = (
    "WITH"
    + _CURRENT_SQL
    + """
SELECT site_id, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE "class" = 'e') AS edible,
  COUNT(*) FILTER (WHERE "class" = 'p') AS poisonous,
  COUNT(*) FILTER (WHERE "class" IS NULL) AS missing,
  COUNT(*) FILTER (WHERE "class" NOT IN ('e', 'p')) AS other,
  COUNT(DISTINCT "class") FILTER (WHERE "class" NOT IN ('e', 'p')) AS distinct_other
FROM current GROUP BY site_id
"""
)

CATEGORY_CLASS_COUNTS_SQL = (
    "WITH"
    + _CURRENT_SQL
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, \"{c}\" AS value, \"class\" FROM current WHERE \"class\" IN ('e', 'p')"
        for c in FEATURE_COLUMNS
    )
    + """)
SELECT column_name, value, COUNT(*) FILTER (WHERE "class" = 'e') AS edible,
  COUNT(*) FILTER (WHERE "class" = 'p') AS poisonous,
  COUNT(*) FILTER (WHERE "class" = 'e') / COUNT(*) AS edible_share
FROM cells GROUP BY column_name, value
"""
)

COLUMN_CARDINALITY_SQL = (
    "WITH"
    + _CURRENT_SQL
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS column_pos, \"{c}\" AS value FROM current"
        for i, c in enumerate(FEATURE_COLUMNS)
    )
    + rf""")
SELECT column_name, column_pos::INT AS column_pos,
  COUNT(DISTINCT value) AS distinct_values,
  COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
  COUNT(DISTINCT value) FILTER (WHERE regexp_matches(value, '^\s*$')) AS blank_values,
  COUNT(DISTINCT value) FILTER (WHERE regexp_matches(value, '^\s|\s$')) AS padded_values,
  COUNT(DISTINCT value) FILTER (WHERE regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_values,
  COUNT(DISTINCT value) > {MAX_CATEGORIES} AS too_wide
FROM cells GROUP BY column_name, column_pos
"""
)
