"""Batch routing of open tickets, and reports on what the router does with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators import metrics
from deskroute.operators.corpus import label_index_frame, training_rows
from deskroute.operators.router import fit_router
from deskroute.operators.routing import route, route_without_model as passthrough, top_two
from deskroute.plans import inputs
from deskroute.plans.models import fit_from_tables
from deskroute.session import cached
from deskroute.session import run_dir

DEFAULT_MODEL_VERSION = 1


def route_tickets(
    spark: SparkSession,
    tables_dir: str,
    *,
    model_version: int = DEFAULT_MODEL_VERSION,
    output: str | None = None,
) -> DataFrame:
    """Route every open ticket with the naive Bayes router and write the routed table.

    The model is trained once and applied to all rows; the routed tickets are written
    as Parquet (to ``output`` or a fresh folder under the shared folder) and returned
    as read back, which also cuts the lineage to the training job.
    """
    fitted = fit_from_tables(spark, tables_dir)
    routed = route(fitted.router, inputs.open_tickets(spark, tables_dir), model_version)
    target = output or run_dir(spark, "routed_tickets")
    routed.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def route_without_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets unchanged, probability 0.0, no model version: nothing is published yet."""
    return passthrough(inputs.open_tickets(spark, tables_dir))


def route_unassigned_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, assignee, probability) for open tickets with no assignee (null or blank)."""
    fitted = fit_from_tables(spark, tables_dir)
    tickets = inputs.open_tickets(spark, tables_dir)
    blank = F.col("assignee").isNull() | F.col("assignee").rlike(r"(?U)^\s*$")
    routed = route(fitted.router, tickets.where(blank), DEFAULT_MODEL_VERSION)
    return routed.select("id", "assignee", "probability")


def holdout_split(labeled: DataFrame, folds: int = 3):
    """Rows whose ``id`` is not a multiple of ``folds`` train; the others are held out."""
    held = F.pmod(F.col("id"), F.lit(folds)) == 0
    return labeled.where(~held), labeled.where(held)


def route_holdout_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on two thirds of the labelled tickets by id, route the rest.

    One row per held-out id: predicted owner, its probability, and the true assignee.
    """
    labeled = inputs.labeled(spark, tables_dir)
    words = inputs.stopwords(spark, tables_dir)
    train_part, held = holdout_split(labeled)
    with cached(training_rows(train_part, words).select("assignee", "_words")) as t:
        router = fit_router(t, "naive-bayes", words)
    tickets = held.dropDuplicates(["id"])
    routed = route(router, tickets.withColumn("true_assignee", F.col("assignee")), keep=["true_assignee"])
    return routed.select("id", "assignee", "probability", "true_assignee")


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted metrics, accuracy percent and pair count on held-out labelled tickets."""
    pairs = route_holdout_slice(spark, tables_dir).where(F.col("true_assignee").isNotNull())
    conf = metrics.confusion(pairs, "true_assignee", "assignee")
    return metrics.weighted(conf, extras=True)


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy against confidence, in ten equal-width probability bins."""
    rows = route_holdout_slice(spark, tables_dir).where(F.col("true_assignee").isNotNull())
    b = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    hit = (F.col("assignee") == F.col("true_assignee")).cast("double")
    return rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("probability").alias("mean_probability"),
        F.avg(hit).alias("accuracy"),
    )


def low_confidence_review_queue(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Open tickets whose winning probability is below ``threshold``, with the runner-up."""
    fitted = fit_from_tables(spark, tables_dir)
    ranked = top_two(fitted.router, inputs.open_tickets(spark, tables_dir))
    return ranked.where(F.col("probability") < threshold)


def confidence_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per predicted assignee: exact ticket count and approximate p50/p90/p99 confidence."""
    routed = route_tickets(spark, tables_dir)
    q = F.percentile_approx("probability", [0.5, 0.9, 0.99], accuracy)
    return (
        routed.groupBy("assignee")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
        .select(
            "assignee",
            "tickets",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def routing_mix_vs_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each office's share of routed open tickets next to its share of the training rows."""
    fitted = fit_from_tables(spark, tables_dir)
    order = list(zip(fitted.router.labels, fitted.router.label_rows))
    labels = label_index_frame(spark, order)
    tickets = inputs.open_tickets(spark, tables_dir)
    routed = route(fitted.router, tickets, DEFAULT_MODEL_VERSION)
    per_label = routed.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("routed"), F.avg("probability").alias("mean_probability")
    )
    total_open = tickets.agg(F.count(F.lit(1)).alias("open_rows"))
    total_train = sum(n for _, n in order)
    return (
        labels.join(per_label, "assignee", "left")
        .withColumn("_k", F.lit(1))
        .join(total_open.withColumn("_k", F.lit(1)), "_k")
        .select(
            "assignee",
            "label_index",
            (F.col("n_rows") / F.lit(float(total_train))).alias("train_share"),
            F.coalesce("routed", F.lit(0)).cast("bigint").alias("routed"),
            F.coalesce(F.col("routed") / F.col("open_rows"), F.lit(0.0)).alias("routed_share"),
            "mean_probability",
        )
    )

