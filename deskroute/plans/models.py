"""Fitting routers from a tables folder, with the corpus cached for the fit only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskroute.operators.corpus import training_rows
from deskroute.operators.router import LearnerSettings, Router, fit_router
from deskroute.plans import inputs
from deskroute.session import cached


@dataclass
class Fitted:
    router: Router
    training: DataFrame
    stopwords: list[str]
    labeled: DataFrame


def fit_from_tables(
    spark: SparkSession,
    tables_dir: str,
    algorithm: str = "naive-bayes",
    *,
    clean_training: bool = True,
    settings: LearnerSettings | None = None,
) -> Fitted:
    """Fit a router on ``labeled_ticket`` with the ``stopword`` list."""
    labeled = inputs.labeled(spark, tables_dir)
    words = inputs.stopwords(spark, tables_dir)
    training = training_rows(labeled, words, clean_text=clean_training)
    with cached(training.select("assignee", "_words")) as t:
        router = fit_router(t, algorithm, words, settings)
    return Fitted(router, training, words, labeled)
