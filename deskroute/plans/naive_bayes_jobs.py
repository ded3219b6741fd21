"""The default router, multinomial naive Bayes: its features, parameters and training quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators import metrics
from deskroute.operators.corpus import label_index_frame
from deskroute.operators.features import hashed_tf as hashed_tf_rows
from deskroute.operators.features import idf_table, naive_bayes_parameters
from deskroute.operators.features import tf_idf as tf_idf_rows
from deskroute.functions.vectors import as_array
from deskroute.operators.router import CONFIDENCE, PREDICTED, PROBABILITY
from deskroute.operators.routing import class_probabilities as class_probability_rows
from deskroute.operators.routing import predictions
from deskroute.functions.text import clean_tokens
from deskroute.plans import inputs
from deskroute.plans.builds import default_store
from deskroute.plans.models import fit_from_tables


def _open_words(spark: SparkSession, tables_dir: str, stopwords: list[str]) -> DataFrame:
    t = inputs.open_tickets(spark, tables_dir)
    return t.select("id", clean_tokens("description", stopwords).alias("_words"))


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, bucket, tf) of each open ticket's cleaned tokens in 10,000 hash buckets."""
    words = inputs.stopwords(spark, tables_dir)
    return hashed_tf_rows(_open_words(spark, tables_dir, words))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(bucket, df, idf) over the training corpus, for buckets some row holds."""
    fitted = fit_from_tables(spark, tables_dir)
    return idf_table(spark, fitted.router)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, bucket, weight): open tickets' counts times the training corpus's IDF."""
    fitted = fit_from_tables(spark, tables_dir)
    return tf_idf_rows(_open_words(spark, tables_dir, fitted.stopwords), fitted.router)


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(assignee, label_index, bucket, log_prior, log_likelihood) of the fitted router.

    The router is stored as a new version, with its label order and stop list, but not
    published: routing goes on with the model in force.
    """
    router = fit_from_tables(spark, tables_dir).router
    default_store(spark).save(router, publish=False)
    return naive_bayes_parameters(spark, router)


def train_naive_bayes_raw_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes parameters when training on uncleaned, whitespace-split descriptions."""
    fitted = fit_from_tables(spark, tables_dir, clean_training=False)
    return naive_bayes_parameters(spark, fitted.router)


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, assignee, label_index, probability) for every open ticket and class."""
    fitted = fit_from_tables(spark, tables_dir)
    return class_probability_rows(fitted.router, inputs.open_tickets(spark, tables_dir))


def _scored_training(spark: SparkSession, tables_dir: str):
    fitted = fit_from_tables(spark, tables_dir)
    scored = predictions(fitted.router, fitted.training, ["id", "assignee"], from_words=True)
    index = F.array_position(F.array(*[F.lit(x) for x in fitted.router.labels]), F.col("assignee")) - 1
    return fitted, scored.withColumn("label", index.cast("double"))


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, label, prediction): the router scoring its own training rows."""
    _, scored = _scored_training(spark, tables_dir)
    return scored.select("id", "label", "prediction")


def _confusion(spark: SparkSession, tables_dir: str):
    fitted, scored = _scored_training(spark, tables_dir)
    return fitted, metrics.confusion(scored, "label", "prediction")


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six weighted metrics of the build report, on the training rows."""
    _, conf = _confusion(spark, tables_dir)
    return metrics.weighted(conf)


def accuracy_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 x share of training rows whose predicted assignee equals the true one."""
    _, scored = _scored_training(spark, tables_dir)
    return metrics.accuracy_percent(scored, "assignee", "predicted")


def per_assignee_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, predictions, TP, precision, recall, F-measure and FPR per class."""
    fitted, conf = _confusion(spark, tables_dir)
    names = label_index_frame(spark, [(x, 0) for x in fitted.router.labels]).select(
        "assignee", F.col("label_index").alias("cls")
    )
    return metrics.per_class(conf).join(names, "cls", "left").select(
        "assignee",
        F.col("cls").alias("label_index"),
        "support",
        "predicted",
        "true_positives",
        "precision",
        "recall",
        "f_measure",
        "false_positive_rate",
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(true_assignee, predicted_assignee, rows) for every combination that occurs."""
    fitted, scored = _scored_training(spark, tables_dir)
    return metrics.confusion(scored, "assignee", "predicted").select(
        F.col("label").alias("true_assignee"), F.col("prediction").alias("predicted_assignee"), "rows"
    )


def misrouted_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training tickets the router gets wrong, with both probabilities; one row per id."""
    fitted = fit_from_tables(spark, tables_dir)
    router = fitted.router
    rows = fitted.training.dropDuplicates(["id"])
    scored = router.score(rows, from_words=True)
    index = F.array_position(F.array(*[F.lit(x) for x in router.labels]), F.col("assignee"))
    return scored.where(F.col(PREDICTED) != F.col("assignee")).select(
        "id",
        "assignee",
        F.col(PREDICTED).alias("predicted"),
        F.col(CONFIDENCE).alias("probability"),
        F.element_at(as_array(PROBABILITY), index.cast("int")).alias("true_probability"),
    )

