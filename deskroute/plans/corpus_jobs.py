"""Jobs that read and profile the labelled corpus before any model is built."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators import corpus
from deskroute.operators.features import hashed_tf, token_buckets
from deskroute.plans import inputs

log = logging.getLogger(__name__)

# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# label_index returns: labels by descending row count, ties by code point order.
LABEL_INDEX_SQL = """
SELECT assignee,
       CAST(row_number() OVER (ORDER BY n_rows DESC, assignee ASC) - 1 AS DOUBLE) AS label_index,
       n_rows
FROM (SELECT assignee, count(*) AS n_rows
      FROM labeled_ticket WHERE assignee IS NOT NULL GROUP BY assignee)
"""

# Reference SQL for label_variants: spellings equal after trimming and lower-casing.
LABEL_VARIANTS_SQL = """
WITH per_raw AS (
  SELECT lower(regexp_replace(assignee, '^\\s+|\\s+$', '', 'g')) AS canonical, assignee, count(*) AS n
  FROM labeled_ticket WHERE assignee IS NOT NULL GROUP BY 1, 2)
SELECT canonical,
       list_sort(list(assignee)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_rows,
       first(assignee ORDER BY n DESC, assignee ASC) AS main
FROM per_raw
WHERE canonical <> ''
GROUP BY canonical
HAVING count(*) >= 2
"""

# Reference SQL for training_projection: labelled rows, null text as "".
TRAINING_PROJECTION_SQL = """
SELECT id, coalesce(description, '') AS description, assignee
FROM labeled_ticket WHERE assignee IS NOT NULL
"""


def scan_labeled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row, all eleven ticket columns, values unchanged."""
    return inputs.labeled(spark, tables_dir)


def training_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, description, assignee) for labelled rows; unlabelled rows are dropped and counted."""
    labeled = inputs.labeled(spark, tables_dir)
    dropped = labeled.where(F.col("assignee").isNull()).count()
    log.info("training projection drops %d unlabelled rows", dropped)
    return corpus.training_projection(labeled)


def training_corpus_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: dropped, empty and repeated rows, label count, majority share."""
    return corpus.corpus_audit(inputs.labeled(spark, tables_dir), inputs.stopwords(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(assignee, label_index, n_rows): the class numbering every model uses."""
    order = corpus.fit_label_order(inputs.training(spark, tables_dir))
    return corpus.label_index_frame(spark, order)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignee spellings equal after trimming and lower-casing."""
    return corpus.label_variants(inputs.labeled(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training texts carrying more than one assignee."""
    return corpus.conflicting_labels(inputs.labeled(spark, tables_dir), inputs.stopwords(spark, tables_dir))


def top_terms_per_assignee(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(assignee, rank, term, n): each label's ten most frequent cleaned words."""
    return corpus.top_terms(inputs.training(spark, tables_dir), k)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(assignee, rows, distinct_terms): approximate vocabulary per label."""
    return corpus.vocabulary_size(inputs.training(spark, tables_dir))


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets that two or more distinct training tokens share, with the rows touching them.

    Distinct tokens are hashed once each; the rows-per-bucket count comes from each
    row's own bucket set, so no token list is ever gathered per row or per bucket
    beyond the colliding ones.
    """
    training = inputs.training(spark, tables_dir)
    terms = token_buckets(
        training.select(F.explode("_words").alias("term")).distinct(), "term"
    )
    colliding = (
        terms.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_terms"), F.sort_array(F.collect_list("term")).alias("terms"))
        .where(F.col("n_terms") >= 2)
    )
    rows = (
        hashed_tf(training.withColumn("_row", F.lit(1)), key="_row")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return colliding.join(rows, "bucket", "left").select(
        F.col("bucket").cast("int"), "n_terms", "terms", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
