"""Encoding jobs: vocabularies, dictionary codes, one-hot lists and feature vectors.

Vocabulary fitting is one distributed aggregation over the whole table.
Applying a vocabulary is a narrow projection of literal comparisons, so the
encoding of a row never depends on other rows or on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.columns import CAP_COLUMNS, FEATURE_COLUMNS
from sporecast.functions import onehot as oh
from sporecast.functions.sql import category_view, register_onehot
from sporecast.operators import vocabulary as vocab_ops
from sporecast.operators.current import labelled
from sporecast.plans.common import current, distinct_obs, table
from sporecast.session import work_path
from sporecast.sources.model_store import ModelError, Vocabulary


def _model_vocabulary(spark: SparkSession, folder: str, model_id: int) -> Vocabulary:
    rows = vocab_ops.vocabulary_for_model(table(spark, folder, "vocab_entries"), model_id).collect()
    if not rows:
        raise ModelError(f"model {model_id} has no vocabulary")
    return Vocabulary.from_rows(rows)


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Specimen columns under new names; ``bruises`` keeps its own name."""
    s = table(spark, folder, "specimens")
    return s.select(
        "specimen_id",
        F.col("cap_shape").alias("shape"),
        F.col("cap_surface").alias("surface"),
        F.col("cap_color").alias("color"),
        F.col("bruises").alias("bruises"),
    )


def onehot_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode ``class`` with a first-appearance vocabulary fitted over the table."""
    s = table(spark, folder, "specimens")
    fitted = vocab_ops.fit_vocabulary_first_seen(s, ["class"], ["recorded_at", "specimen_id"])
    keys = list(vocab_ops.collect_vocabulary(fitted, ["class"]).keys["class"])
    return s.where(F.col("class").isNotNull()).select(
        "specimen_id", "recorded_at", "class", oh.onehot("class", keys).alias("onehot")
    )


def feature_matrix_build(spark: SparkSession, folder: str, columns=CAP_COLUMNS) -> DataFrame:
    """0/1 float features of the given columns, vocabulary fitted in code-point order."""
    s = table(spark, folder, "specimens")
    vocab = vocab_ops.collect_vocabulary(vocab_ops.fit_vocabulary(s, list(columns)), columns)
    return s.select(
        "specimen_id",
        "recorded_at",
        oh.feature_vector(vocab).alias("features"),
        F.lit(vocab.width).cast("int").alias("width"),
    )


def vocabulary_fit(spark: SparkSession, folder: str, columns=FEATURE_COLUMNS) -> DataFrame:
    """One global vocabulary for the feature columns, codes in code-point order."""
    return vocab_ops.fit_vocabulary(table(spark, folder, "specimens"), list(columns))


def vocabulary_fit_first_seen(spark: SparkSession, folder: str, columns=FEATURE_COLUMNS) -> DataFrame:
    """Vocabulary with codes in order of first appearance by ``(recorded_at, specimen_id)``."""
    return vocab_ops.fit_vocabulary_first_seen(
        table(spark, folder, "specimens"), list(columns), ["recorded_at", "specimen_id"]
    )


def dictionary_encode(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Each feature value replaced by its code in a stored vocabulary (null if unlisted)."""
    vocab = _model_vocabulary(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select(
        "specimen_id",
        "recorded_at",
        *[oh.code_of(c, vocab.keys[c]).alias(c) for c in vocab.columns],
    )


def onehot(spark: SparkSession, folder: str, column: str = "cap_color", model_id: int = 2) -> DataFrame:
    """One column of every observation one-hot encoded against a stored vocabulary."""
    vocab = _model_vocabulary(spark, folder, model_id)
    o = table(spark, folder, "observations")
    return o.select(
        "obs_id",
        "sent_at",
        F.col(column).alias("value"),
        oh.onehot(column, vocab.keys[column]).alias("onehot"),
    )


def onehot_multi(spark: SparkSession, folder: str, model_id: int = 1, columns=CAP_COLUMNS) -> DataFrame:
    """The four cap columns of every specimen row, one OneHot list per column."""
    vocab = _model_vocabulary(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select(
        "specimen_id", "recorded_at", *[oh.onehot(c, vocab.keys[c]).alias(c) for c in columns]
    )


def onehot_indicator(
    spark: SparkSession, folder: str, column: str = "odor", position: int = 1, model_id: int = 2
) -> DataFrame:
    """The indicator at one category position of a column's OneHot list."""
    vocab = _model_vocabulary(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select(
        "specimen_id", "recorded_at", oh.indicator(column, vocab.keys[column], position).alias("indicator")
    )


def onehot_dense(spark: SparkSession, folder: str, column: str = "habitat", model_id: int = 2) -> DataFrame:
    """Booleans in key order for one column of every observation."""
    vocab = _model_vocabulary(spark, folder, model_id)
    o = table(spark, folder, "observations")
    return o.select("obs_id", "sent_at", oh.dense(column, vocab.keys[column]).alias("dense"))


def assemble_dense(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Dense indicators of all feature columns, concatenated in model order."""
    vocab = _model_vocabulary(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select("specimen_id", "recorded_at", oh.dense_vector(vocab).alias("dense"))


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model's feature names as ``column=key``, in feature order."""
    v = table(spark, folder, "vocab_entries")
    return v.select(
        "model_id",
        "feature",
        "column_name",
        "key",
        F.concat(F.col("column_name"), F.lit("="), F.col("key")).alias("name"),
    )


def feature_matrix(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Every specimen row as a float feature vector over a stored vocabulary."""
    vocab = _model_vocabulary(spark, folder, model_id)
    s = table(spark, folder, "specimens")
    return s.select("specimen_id", "recorded_at", oh.feature_vector(vocab).alias("features"))


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the specimen matrix and width under each stored vocabulary."""
    widths = table(spark, folder, "vocab_entries").groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("width")
    )
    n = table(spark, folder, "specimens").count()
    return widths.select("model_id", F.lit(n).cast("long").alias("rows"), "width")


def labeled_matrix(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Feature vector and float label of each current, cleanly labelled specimen."""
    vocab = _model_vocabulary(spark, folder, model_id)
    rows = labelled(current(spark, folder))
    return rows.select("specimen_id", oh.feature_vector(vocab).alias("features"), "label")


def active_feature_indices(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Ascending numbers of the features that are 1, per current specimen."""
    vocab = _model_vocabulary(spark, folder, model_id)
    return current(spark, folder).select("specimen_id", oh.active_features(vocab).alias("active"))


def distinct_feature_rows(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Labelled current specimens grouped by identical active-feature lists."""
    from sporecast.operators.boosting import grouped_rows

    vocab = _model_vocabulary(spark, folder, model_id)
    return grouped_rows(labelled(current(spark, folder)), vocab)


def matrix_slice(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Feature rows of the current specimens named in spot-check requests (by key)."""
    vocab = _model_vocabulary(spark, folder, model_id)
    ids = table(spark, folder, "spot_checks").select("specimen_id").distinct()
    rows = current(spark, folder).join(ids, "specimen_id", "left_semi")
    return rows.select("specimen_id", oh.feature_vector(vocab).alias("features"))


def _invalid_cells(df: DataFrame, vocab: Vocabulary, keep: list[str]) -> DataFrame:
    checks = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            F.when(F.col(c).isNull(), F.lit("null"))
            .when(~oh.is_listed(c, vocab.keys[c]), F.lit("unseen"))
            .alias("reason"),
        )
        for c in vocab.columns
    ]
    return (
        df.select(*keep, F.explode(F.array(*checks)).alias("_cell"))
        .select(*keep, "_cell.*")
        .where(F.col("reason").isNotNull())
    )


class InvalidCategories(ValueError):
    """Raised by strict encoding when any cell is null or unlisted."""


def strict_encode_observations(
    spark: SparkSession, folder: str, model_id: int = 2, rejects: str | None = None
) -> DataFrame:
    """Encode distinct observations strictly: write rejected cells and fail if there are any."""
    vocab = _model_vocabulary(spark, folder, model_id)
    rows = distinct_obs(spark, folder)
    rejects = rejects or work_path(spark, "rejected-cells")
    _invalid_cells(rows, vocab, ["obs_id", "sent_at"]).write.mode("overwrite").parquet(rejects)
    bad = spark.read.parquet(rejects).limit(1).count()
    if bad:
        raise InvalidCategories(f"observations hold invalid categories; rejected cells are in {rejects}")
    return rows.select("obs_id", "sent_at", oh.feature_vector(vocab).alias("features"))


def invalid_category_rows(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """Observation cells that strict encoding rejected: nulls and values missing from the vocabulary."""
    rejects = work_path(spark, "rejected-cells")
    try:
        strict_encode_observations(spark, folder, model_id, rejects)
    except InvalidCategories:
        pass  # the rejected cells are the result
    return spark.read.parquet(rejects)


def unseen_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation values each stored vocabulary lacks, per model, column and value.

    Values that every model knows are nearly all; they are dropped before
    anything is aggregated or shuffled.
    """
    o = table(spark, folder, "observations")
    v = table(spark, folder, "vocab_entries")
    n_models = v.groupBy("column_name").agg(F.count_distinct("model_id").alias("_models"))
    known = (
        v.groupBy("column_name", F.col("key").alias("value"))
        .agg(F.count_distinct("model_id").alias("_knowing"))
        .join(n_models, "column_name")
        .where("_knowing = _models")
        .select("column_name", "value")
    )
    values = (
        vocab_ops.unpivot_columns(o, list(FEATURE_COLUMNS), keep=["obs_id", "sent_at"])
        .where(F.col("value").isNotNull())
        .join(known, ["column_name", "value"], "left_anti")
        .groupBy("column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("obs_id").alias("distinct_obs"),
            F.min("sent_at").alias("first_sent"),
        )
    )
    used = v.select("model_id", "column_name").distinct()
    keys = v.select("model_id", "column_name", F.col("key").alias("value")).distinct()
    candidates = values.join(used, "column_name")
    return candidates.join(keys, ["model_id", "column_name", "value"], "left_anti").select(
        "model_id", "column_name", "value", "rows", "distinct_obs", "first_sent"
    )


def vocabulary_drift(spark: SparkSession, folder: str, model_id: int = 4) -> DataFrame:
    """A stored vocabulary against the categories in all rows of specimens and of observations."""
    stored = vocab_ops.vocabulary_for_model(table(spark, folder, "vocab_entries"), model_id)
    return vocab_ops.vocabulary_drift(stored, table(spark, folder, "specimens"), table(spark, folder, "observations"))


def model_vocabulary_diff(spark: SparkSession, folder: str, old_id: int = 4, new_id: int = 2) -> DataFrame:
    """Keys that the new model's vocabulary adds, removes or codes differently, column by column."""
    v = table(spark, folder, "vocab_entries")
    old, new = (
        v.where(F.col("model_id") == m).select("column_name", "key", F.col("code").alias(name))
        for m, name in ((old_id, "old_code"), (new_id, "new_code"))
    )
    change = (
        F.when(F.col("old_code").isNull(), "added").when(F.col("new_code").isNull(), "removed").otherwise("recoded")
    )
    return (
        old.join(new, ["column_name", "key"], "full")
        .where(~F.col("old_code").eqNullSafe(F.col("new_code")))
        .select("column_name", "key", change.alias("change"), "old_code", "new_code")
    )


def vocabulary_merge_new_categories(
    spark: SparkSession, folder: str, model_id: int = 4, output: str | None = None
) -> DataFrame:
    """Extend a stored vocabulary with categories seen in specimens; write and return it.

    Upsert semantics: the merged table replaces the vocabulary at ``output``;
    running again on the output adds nothing.
    """
    stored = vocab_ops.vocabulary_for_model(table(spark, folder, "vocab_entries"), model_id)
    merged = vocab_ops.merge_new_categories(stored, table(spark, folder, "specimens"))
    output = output or work_path(spark, "merged-vocabulary")
    merged.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of every category (null included) of every feature column."""
    from pyspark.sql import Window

    cur = current(spark, folder)
    counts = (
        vocab_ops.unpivot_columns(cur, list(FEATURE_COLUMNS))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Every column's values (null included) add up to the number of current specimens.
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rows", (F.col("rows") / total).alias("share"))


def onehot_sql(spark: SparkSession, folder: str, model_id: int = 2) -> DataFrame:
    """``onehot`` called from SQL on observation columns with awkward keys."""
    register_onehot(spark)
    category_view(table(spark, folder, "observations"), _model_vocabulary(spark, folder, model_id), "observations")
    return spark.sql("SELECT obs_id, sent_at, onehot(habitat) AS habitat, onehot(odor) AS odor FROM observations")


# Reference statement (DuckDB dialect) for ``category_frequency``.
CATEGORY_FREQUENCY_SQL = """
WITH current AS (
  SELECT * FROM specimens
  QUALIFY ROW_NUMBER() OVER (PARTITION BY specimen_id ORDER BY recorded_at DESC) = 1
),
feats AS (
  SELECT cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing,
         gill_size, gill_color, stalk_shape, stalk_root, stalk_surface_above_ring,
         stalk_surface_below_ring, stalk_color_above_ring, stalk_color_below_ring, veil_type,
         veil_color, ring_number, ring_type, population, habitat
  FROM current
),
cells AS (
  SELECT * FROM feats UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing,
    gill_size, gill_color, stalk_shape, stalk_root, stalk_surface_above_ring,
    stalk_surface_below_ring, stalk_color_above_ring, stalk_color_below_ring, veil_type,
    veil_color, ring_number, ring_type, population, habitat))
)
SELECT column_name, value, COUNT(*) AS rows,
       COUNT(*) / (SELECT COUNT(*) FROM current) AS share
FROM cells GROUP BY column_name, value
"""
