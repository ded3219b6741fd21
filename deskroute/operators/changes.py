"""What has changed in the labelled corpus, and routers that learn only from that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.operators.counts import (
    ALL_ROWS,
    changed_tickets,
    count_tickets,
    fit_from_counts,
    total_counts,
    updated_counts,
    updated_tickets,
)
from deskroute.operators.router import Router
from deskroute.operators.store import ModelStore


def corpus_changes(earlier: DataFrame, now: DataFrame) -> DataFrame:
    """(id, change, old_assignee, new_assignee) for every ticket that differs between two corpora.

    Only the description and the assignee count, and null equals only null. ``change`` is
    ``added``, ``withdrawn`` or ``changed``. Copies of a ticket count as one. Texts are compared by
    a digest, so that only digests are shuffled.
    """

    def digested(corpus: DataFrame, side: str) -> DataFrame:
        content = F.struct("assignee", F.sha2(F.col("description").cast("binary"), 256).alias("text"))
        return corpus.groupBy("id").agg(F.any_value(content).alias(side))

    both = digested(earlier, "old").join(digested(now, "new"), "id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), F.col("old.assignee").alias("old_assignee"), F.col("new.assignee").alias("new_assignee")
    )


def build_with_counts(spark: SparkSession, labeled: DataFrame, stopwords: list[str], store: ModelStore) -> Router:
    """Count the whole corpus, fit a naive Bayes router on the counts, and store and publish both."""
    version = store.take_version()
    path = f"naive-bayes/{version}"
    tickets = store.save_table(count_tickets(labeled, stopwords), f"{path}/tickets")
    counts = store.save_table(total_counts(tickets), f"{path}/counts")
    return _publish(fit_from_counts(counts, stopwords), version, path, store)


def refresh_router(spark: SparkSession, labeled: DataFrame, store: ModelStore, version: int) -> Router:
    """Bring the router ``version`` up to date with ``labeled``, as a new version.

    Only tickets that have come or changed since are cleaned and counted; what has gone is taken
    off by its stored counts. The result equals a router fitted on the whole of ``labeled``.
    """
    before = store.load(version)
    old = f"{before.algorithm}/{version}"
    tickets, counts = store.read_table(f"{old}/tickets"), store.read_table(f"{old}/counts")
    new_version = store.take_version()
    path = f"naive-bayes/{new_version}"
    changes = store.save_table(changed_tickets(tickets, labeled, before.stopwords, before.num_features), f"{path}/changes")
    store.save_table(updated_tickets(tickets, changes), f"{path}/tickets")
    counts = store.save_table(updated_counts(counts, changes), f"{path}/counts")
    return _publish(fit_from_counts(counts, before.stopwords), new_version, path, store)


def _publish(router: Router, version: int, path: str, store: ModelStore) -> Router:
    store.save_files(router, path)
    store.announce(version, router.algorithm, path)
    router.version = version
    return router


def compare_offices(store: ModelStore, before: int, now: int) -> DataFrame:
    """Each office's training rows in two versions, with its prior and total weight in the newer one.

    Both are null for an office that has no training row left.
    """
    router = store.load(now)
    rows = lambda version, name: (
        store.read_table(f"naive-bayes/{version}/counts").where(F.col("bucket") == ALL_ROWS).groupBy("assignee").agg(F.sum("rows").alias(name))
    )
    spark = store.spark
    weights = spark.createDataFrame(list(enumerate(router.idf_model.getScalingVec().toArray().tolist())), "bucket int, idf double")
    words = store.read_table(f"naive-bayes/{now}/counts").where(F.col("bucket") != ALL_ROWS)
    total = words.join(weights, "bucket").groupBy("assignee").agg(F.sum(F.col("tf") * F.col("idf")).alias("total_weight"))
    priors = list(zip(router.labels, router.learner_model.pi.toArray().tolist()))
    learned = spark.createDataFrame(priors, "assignee string, log_prior double").join(total, "assignee", "left")
    return (
        rows(before, "rows_before")
        .join(rows(now, "rows_now"), "assignee", "full")
        .join(learned, "assignee", "left")
        .select(
            "assignee",
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.coalesce("rows_now", F.lit(0)).alias("rows_now"),
            "log_prior",
            F.when(F.col("log_prior").isNotNull(), F.coalesce("total_weight", F.lit(0.0))).alias("total_weight"),
        )
    )
