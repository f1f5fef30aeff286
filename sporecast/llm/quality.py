"""Quality rules whose thresholds adapt to each language and source.

Fixed rules reject texts that are very short or repeat themselves. For the rest,
quantile sketches of three measures are gathered for each language and source.
Sketches merge, so a source with few documents in a language uses the sketch of
the whole language. A document is rejected if a measure lies far outside the
usual range of its group: beyond the upper (or lower) decile by more than
``REACH`` times the distance between the median and that decile, and by at least
a smallest margin.

A null text has no words and fails the fixed rules. Documents without a language
or source form groups of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.session import work_path
from sporecast.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
GRAM = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_GROUP = 200
REACH = 4.0
#: Smallest distance from the decile at which a document is rejected, by measure.
MARGINS = {"mean_word": 2.0, "symbol_share": 0.05, "dup_line_share": 0.1}


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of five that occur at least twice in the array."""

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.get(places, i + 1) - p, F.lit(GRAM)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(GRAM)))

    def places(runs: Column) -> Column:
        numbered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def twice(ordered: Column) -> Column:
            same = lambda run, i: F.coalesce(F.get(ordered, i)["run"] == run, F.lit(False))
            kept = F.filter(ordered, lambda x, i: same(x["run"], i - 1) | same(x["run"], i + 1))
            return F.sort_array(F.transform(kept, lambda x: x["at"]))

        return _let(_let(numbered, twice), covered)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - GRAM)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(GRAM)]))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    count = _let(
        _let(hashed, runs), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(places(found))
    )
    return F.when(F.size(words) >= GRAM, count).otherwise(0).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """Count words, word characters, symbols, repeated lines and repeated words of every whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = documents.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long")
        .alias("n_dup_lines"),
    )
    return counted.withColumns(
        {"n_words": F.size("words").cast("long"), "n_repeat_words": repeated_words(F.col("words"))}
    ).drop("words")


def judge(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Add ``base_failed`` (fixed rules) and ``kept`` (those and the adaptive thresholds) to the measures."""
    path = work_path(spark, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measure(documents).withColumns(
        {
            "base_failed": failed,
            "mean_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
        }
    )
    measured.write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")

    usual = measured.where(~F.col("base_failed"))
    by_source = usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in MARGINS]
    )
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in MARGINS])
    sketches = by_source.join(by_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    limits = [F.col("lang").alias("_lang"), F.col("source").alias("_source")]
    for name, margin in MARGINS.items():
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_lang"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.9))
        limits.append((high + F.greatest(REACH * (high - middle), F.lit(margin))).alias(f"{name}_most"))
        limits.append((low - F.greatest(REACH * (middle - low), F.lit(margin))).alias(f"{name}_least"))
    sketches.select(limits).write.parquet(f"{path}/thresholds")
    thresholds = spark.read.parquet(f"{path}/thresholds")

    outside = F.lit(False)
    for name in MARGINS:
        outside = outside | (F.col(name) > F.col(f"{name}_most")) | (F.col(name) < F.col(f"{name}_least"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(thresholds, same_group, "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document."""
    return judge(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word", "symbol_share", "dup_line_share",
    )
