"""The labelled corpus: training rows, label numbering and corpus profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.text import clean, clean_tokens, raw_tokens

# Labels are collected to the driver to number them; this bounds that list.
MAX_LABELS = 1_000_000


def training_projection(labeled: DataFrame) -> DataFrame:
    """Keep the two training fields of every labelled row.

    Unlabelled rows (null assignee) are dropped; a null description becomes "". Rows
    are not de-duplicated, trimmed or case-folded: "" and spelling variants of an
    assignee are separate labels.
    """
    return labeled.where(F.col("assignee").isNotNull()).select(
        "id",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "assignee",
    )


def training_rows(labeled: DataFrame, stopwords: list[str], *, clean_text: bool = True) -> DataFrame:
    """Training rows with their feature tokens in ``_words``.

    With ``clean_text`` the tokens are the words of the cleaned description; without
    it they are the raw description split as the feature tokenizer does.
    """
    words = clean_tokens("description", stopwords) if clean_text else raw_tokens("description")
    return training_projection(labeled).select("id", "assignee", "description", words.alias("_words"))


def label_counts(training: DataFrame, column: str = "assignee") -> DataFrame:
    return training.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def fit_label_order(training: DataFrame, column: str = "assignee") -> list[tuple[str, int]]:
    """Labels by descending row count, ties by code point order, with their counts."""
    rows = (
        label_counts(training, column)
        .orderBy(F.col("n_rows").desc(), F.col(column).asc())
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(rows) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    return [(r[column], int(r["n_rows"])) for r in rows]


def label_index_frame(spark: SparkSession, order: list[tuple[str, int]]) -> DataFrame:
    """(assignee, label_index, n_rows) for a fitted label order."""
    schema = T.StructType(
        [
            T.StructField("assignee", T.StringType()),
            T.StructField("label_index", T.DoubleType()),
            T.StructField("n_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(
        [(label, float(i), n) for i, (label, n) in enumerate(order)], schema
    )


def corpus_audit(labeled: DataFrame, stopwords: list[str]) -> DataFrame:
    """One-row profile of a labelled table before a build.

    The table is grouped once by all of its columns, giving each distinct row with its
    number of copies (a partial aggregation, so even a very large group of copies
    collapses before the shuffle). Every row count is a copy-weighted sum over those
    rows and the cleaner runs once per distinct row. Label counts come from a second,
    narrow pass: a per-assignee count combined map-side, so only one full-row shuffle
    happens.
    """
    copies = labeled.groupBy(*labeled.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    labelled = F.col("assignee").isNotNull()

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    base = copies.agg(
        F.sum(n).alias("rows_total"),
        weighted(F.col("assignee").isNull()).alias("rows_unlabelled"),
        weighted(F.col("assignee") == "").alias("rows_empty_label"),
        weighted(F.col("description").isNull()).alias("rows_null_description"),
        weighted(labelled & (clean("description", stopwords) == "")).alias("rows_empty_after_clean"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col("id")).alias("distinct_ids"),
    )
    labels = (
        label_counts(labeled.where(labelled))
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.max("n_rows").alias("majority_rows"),
            F.sum("n_rows").alias("training_rows"),
        )
    )
    # Two one-row aggregates side by side, matched on a constant key.
    out = base.withColumn("_k", F.lit(1)).join(labels.withColumn("_k", F.lit(1)), "_k")
    return out.select(
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("rows_unlabelled").cast("bigint").alias("rows_unlabelled"),
        F.col("rows_empty_label").cast("bigint").alias("rows_empty_label"),
        F.col("rows_null_description").cast("bigint").alias("rows_null_description"),
        F.col("rows_empty_after_clean").cast("bigint").alias("rows_empty_after_clean"),
        (F.col("rows_total") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "distinct_ids",
        F.coalesce(F.col("labels"), F.lit(0)).cast("bigint").alias("labels"),
        F.try_divide(F.col("majority_rows").cast("double"), F.col("training_rows")).alias("majority_share"),
    )


def label_variants(labeled: DataFrame) -> DataFrame:
    """Assignee spellings that collapse to one office after trimming and lower-casing."""
    canonical = F.lower(F.regexp_replace(F.col("assignee"), r"^\s+|\s+$", ""))
    per_raw = (
        labeled.where(F.col("assignee").isNotNull())
        .groupBy(canonical.alias("canonical"), F.col("assignee"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_raw.where(F.col("canonical") != "")
        .groupBy("canonical")
        .agg(
            F.sort_array(F.collect_list("assignee")).alias("variants"),
            F.sum("n").alias("n_rows"),
            F.min_by(F.col("assignee"), F.struct(-F.col("n"), F.col("assignee"))).alias("main"),
        )
        .where(F.size("variants") >= 2)
    )


def conflicting_labels(labeled: DataFrame, stopwords: list[str]) -> DataFrame:
    """Cleaned texts that occur with two or more different assignees."""
    per_pair = (
        training_projection(labeled)
        .select(clean("description", stopwords).alias("cleaned"), "assignee")
        .where(F.col("cleaned") != "")
        .groupBy("cleaned", "assignee")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pair.groupBy("cleaned")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sort_array(F.collect_list("assignee")).alias("assignees"),
            F.max("n").alias("top"),
        )
        .where(F.size("assignees") >= 2)
        .select(
            "cleaned",
            "n_rows",
            "assignees",
            (F.col("top") / F.col("n_rows")).alias("top_share"),
        )
    )


def top_terms(training: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of each label, ranked without gaps.

    Counting is a partial aggregation. Ranking is done in two exact stages so a label
    holding a large share of the corpus is not sorted in one task: first within
    (label, hash of term) sub-groups, keeping ``k`` each, then over those survivors;
    the overall top ``k`` of a label is always among its sub-groups' top ``k``.
    """
    counts = (
        training.select("assignee", F.explode("_words").alias("term"))
        .where(F.col("term") != "")
        .groupBy("assignee", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = (F.col("n").desc(), F.col("term").asc())
    salt = F.pmod(F.xxhash64("term"), F.lit(salt_buckets))
    first = Window.partitionBy("assignee", "_salt").orderBy(*order)
    survivors = (
        counts.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
    )
    w = Window.partitionBy("assignee").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("assignee", F.col("rank").cast("int"), "term", "n")
    )


def vocabulary_size(training: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and approximate distinct non-empty tokens per label (HyperLogLog++)."""
    rows = training.groupBy("assignee").agg(F.count(F.lit(1)).alias("rows"))
    terms = (
        training.select("assignee", F.explode("_words").alias("term"))
        .where(F.col("term") != "")
        .groupBy("assignee")
        .agg(F.approx_count_distinct("term", relative_error).alias("distinct_terms"))
    )
    return rows.join(terms, "assignee", "left").select(
        "assignee", "rows", F.coalesce(F.col("distinct_terms"), F.lit(0)).cast("bigint").alias("distinct_terms")
    )
