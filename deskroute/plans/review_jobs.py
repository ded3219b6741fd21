"""Reports for the people who review routed tickets and newly trained models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.functions.vectors import as_array
from deskroute.functions.text import clean_tokens
from deskroute.operators.corpus import fit_label_order, training_rows
from deskroute.operators.features import token_buckets
from deskroute.operators.router import CONFIDENCE, PREDICTED, RAW, WORDS, Router, fit_router
from deskroute.plans import inputs
from deskroute.plans.builds import default_store
from deskroute.plans.models import fit_from_tables
from deskroute.plans.routing_jobs import route_tickets
from deskroute.session import cached, run_dir

# Models trained before this time stand for the one in force.
IN_FORCE_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def stale_assignee_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets whose display name isn't the current name of the office they are routed to.

    An office's current name is the one that most of its labelled tickets carry, ties going
    to the smaller name.
    """
    named = inputs.labeled(spark, tables_dir).where("assignee <> '' AND assignee_name <> ''")
    counts = named.groupBy("assignee", "assignee_name").agg(F.count(F.lit(1)).alias("n"))
    current = counts.groupBy("assignee").agg(
        F.min_by("assignee_name", F.struct(-F.col("n"), F.col("assignee_name"))).alias("current_name")
    )
    routed = route_tickets(spark, tables_dir).where("assignee_name <> ''").select("id", "assignee", "assignee_name")
    return routed.join(current, "assignee").where("assignee_name <> current_name").select(
        "id", "assignee", "assignee_name", "current_name"
    )


def preview_model_change(spark: SparkSession, tables_dir: str, in_force_before: dt.datetime = IN_FORCE_BEFORE) -> DataFrame:
    """Open tickets that a retrained model would send to another office than the model in force.

    The model in force is fitted on the tickets created before ``in_force_before``; the new one,
    fitted on all tickets, is saved without being published. With no ticket that old, there is
    no model in force, and tickets keep the assignee that they have.
    """
    stopwords = inputs.stopwords(spark, tables_dir)
    old_rows = inputs.labeled(spark, tables_dir).where(F.col("created_at") < F.lit(in_force_before))
    with cached(training_rows(old_rows, stopwords).select("assignee", WORDS)) as rows:
        in_force = None if rows.isEmpty() else fit_router(rows, "naive-bayes", stopwords)
    new = fit_from_tables(spark, tables_dir).router
    default_store(spark).save(new, publish=False)

    tickets = inputs.open_tickets(spark, tables_dir).select("id", "description", "assignee")
    if in_force:
        tickets = in_force.score(tickets).select(
            "id", "description", F.col(PREDICTED).alias("current_assignee"), F.col(CONFIDENCE).alias("current_probability")
        )
    else:
        tickets = tickets.withColumnRenamed("assignee", "current_assignee").withColumn("current_probability", F.lit(0.0))
    both = new.score(tickets)
    return both.where(~F.col("current_assignee").eqNullSafe(F.col(PREDICTED))).select(
        "id",
        "current_assignee",
        "current_probability",
        F.col(PREDICTED).alias("new_assignee"),
        F.col(CONFIDENCE).alias("new_probability"),
    )


def bucket_weights(spark: SparkSession, router: Router) -> DataFrame:
    """(bucket, weights): what one occurrence of a bucket adds to each class's naive Bayes score."""
    weights = (router.learner_model.theta.toArray() * router.idf_model.idf.toArray()).T
    rows = [(bucket, w.tolist()) for bucket, w in enumerate(weights)]
    return spark.createDataFrame(rows, "bucket int, weights array<double>")


def explain_routed_tickets(spark: SparkSession, tables_dir: str, terms: int = 3) -> DataFrame:
    """The words of each open ticket that spoke most for its office over the runner-up.

    A word's contribution is its share of the difference between the two offices' scores.
    """
    router = fit_from_tables(spark, tables_dir).router
    if len(router.labels) < 2:
        columns = "id bigint, rank int, assignee string, runner_up string, term string, contribution double"
        return spark.createDataFrame([], columns)
    scored = router.transform(inputs.open_tickets(spark, tables_dir).select("id", "description"))
    ranked = F.array_sort(F.transform(as_array(RAW), lambda s, k: F.struct((-s).alias("neg"), k.alias("k"))))
    top = scored.select("id", WORDS, ranked.alias("ranked"))
    words = top.select(
        "id", F.col("ranked")[0]["k"].alias("first"), F.col("ranked")[1]["k"].alias("second"), F.explode(WORDS).alias("term")
    )
    counted = words.groupBy("id", "first", "second", "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = token_buckets(counted, num_features=router.num_features).join(bucket_weights(spark, router), "bucket")
    lead = F.col("weights")[F.col("first")] - F.col("weights")[F.col("second")]
    contributions = weighted.withColumn("contribution", F.round(F.col("n") * lead, 6))
    order = Window.partitionBy("id").orderBy(F.col("contribution").desc(), "term")
    labels = F.array(*[F.lit(label) for label in router.labels])
    return contributions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms).select(
        "id", "rank", labels[F.col("first")].alias("assignee"), labels[F.col("second")].alias("runner_up"), "term", "contribution"
    )


def retraining_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How accurate a model stays with age: train at the start of each quarter, score all later tickets.

    A model for a quarter learns from the labelled tickets that were created and closed before
    it (UTC) and routes those created in it or later. One row for each pair of training quarter
    and scored quarter; a quarter without anything to learn from has none. Repeated rows count
    each time in training, and once in ``tickets`` and ``accuracy``.
    """
    stopwords = inputs.stopwords(spark, tables_dir)
    quarter = lambda time: F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "quarter")
    created, closed = quarter("created_at"), quarter("closed_at")
    # The text is cleaned once for all models.
    folder = run_dir(spark, "retraining-backtest")
    labeled = inputs.labeled(spark, tables_dir).where("assignee is not null and created_at is not null")
    labeled.fillna("", ["description"]).select(
        "id",
        "assignee",
        clean_tokens("description", stopwords).alias(WORDS),
        created.alias("quarter"),
        F.when(closed.isNotNull(), F.greatest(created, closed)).alias("known_after"),
    ).write.parquet(folder)
    tickets = spark.read.parquet(folder)

    results = spark.createDataFrame([], "trained_at date, quarter date, training_rows bigint, tickets bigint, accuracy double")
    for (start,) in tickets.select("quarter").distinct().orderBy("quarter").collect():
        known = tickets.where(F.col("known_after") < F.lit(start))
        order = fit_label_order(known)
        if not order:
            continue
        router = fit_router(known, "naive-bayes", stopwords, label_order=order)
        scored = router.score(tickets.where(F.col("quarter") >= F.lit(start)), from_words=True)
        right = F.count_distinct(F.when(F.col(PREDICTED) == F.col("assignee"), F.col("id")))
        results = results.unionByName(
            scored.groupBy("quarter")
            .agg(F.count_distinct("id").alias("tickets"), right.alias("right"))
            .select(
                F.lit(start).alias("trained_at"),
                "quarter",
                F.lit(sum(n for _, n in order)).cast("bigint").alias("training_rows"),
                "tickets",
                F.try_divide("right", "tickets").alias("accuracy"),
            )
        )
    return results
