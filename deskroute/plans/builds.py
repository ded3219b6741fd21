"""Model builds: train, cross-validate, store, publish and report.

A build reads the labelled corpus with its declared schema, drops and counts unlabelled
rows, cleans and featurises the text, cross-validates the chosen learner, refits the
best setting on every training row, saves it as a new version (never overwriting),
publishes the version once the save has completed, and appends its metrics to the
build report table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute import ALGORITHMS, DEFAULT_ALGORITHM
from deskroute.operators import metrics
from deskroute.operators.corpus import training_rows
from deskroute.operators.crossval import cross_validate as run_cross_validation
from deskroute.operators.crossval import PreparedFolds, smoothing_grid
from deskroute.operators.router import (
    CONFIDENCE,
    PREDICTED,
    PREDICTION,
    LearnerSettings,
    Router,
    check_algorithm,
    fit_router,
)
from deskroute.operators.routing import predictions, route
from deskroute.operators.store import ModelStore
from deskroute.plans import inputs
from deskroute.schemas import REPORT_SCHEMA
from deskroute.session import cached, shared_dir

log = logging.getLogger(__name__)

DEFAULT_BUILD_ID = 10_000
REPORT_METRICS = metrics.WEIGHTED_METRICS + ("accuracy_percent",)


def default_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, f"{shared_dir(spark)}/deskroute/models")


def default_report_table(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/deskroute/build_report"


def training_metrics(router: Router, training: DataFrame) -> dict[str, float]:
    """The six weighted metrics and accuracy percent of ``router`` on its training rows.

    Scoring happens once; every metric comes from the same small confusion table.
    """
    scored = router.transform_words(training.select("assignee", "_words")).select(
        "assignee", F.col(PREDICTED).alias("predicted")
    )
    conf = metrics.confusion(scored, "assignee", "predicted")
    values = {r.metric: float(r.value) for r in metrics.weighted(conf).collect()}
    values["accuracy_percent"] = values["accuracy"] * 100.0
    return values


def report_frame(spark: SparkSession, build_id, algorithm: str, values: dict[str, float]) -> DataFrame:
    rows = [(build_id, algorithm, k, float(v)) for k, v in values.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def append_report(report: DataFrame, table: str) -> None:
    report.coalesce(1).write.mode("append").parquet(table)


def fit_and_measure(
    spark: SparkSession,
    training: DataFrame,
    stopwords: list[str],
    algorithm: str,
    grid: list[LearnerSettings] | None = None,
    prepared: PreparedFolds | None = None,
) -> tuple[Router, dict[str, float]]:
    """Cross-validate, refit the best setting on all rows and measure it on them.

    ``training`` holds ``id``, ``assignee`` and ``_words`` and should be cached. Several builds
    on the same rows can share ``prepared``.
    """
    cv = run_cross_validation(spark, training, algorithm, grid or [LearnerSettings()], stopwords, prepared=prepared)
    return cv.model, training_metrics(cv.model, training) | {"cv_f_measure": cv.best_average}


def count_unlabelled(labeled: DataFrame) -> int:
    return labeled.where(F.col("assignee").isNull()).count()


def build(
    spark: SparkSession,
    labeled: DataFrame,
    stopwords: list[str],
    algorithm: str = DEFAULT_ALGORITHM,
    *,
    build_id: int | None = DEFAULT_BUILD_ID,
    grid: list[LearnerSettings] | None = None,
    store: ModelStore | None = None,
    report_table: str | None = None,
    clean_training: bool = True,
) -> tuple[DataFrame, Router]:
    """Run one build on an already-read labelled frame; returns its report and router."""
    check_algorithm(algorithm)
    unlabelled = count_unlabelled(labeled)
    log.info("build %s drops %d unlabelled rows", build_id, unlabelled)
    training = training_rows(labeled, stopwords, clean_text=clean_training)
    with cached(training.select("id", "assignee", "_words")) as rows:
        router, values = fit_and_measure(spark, rows, stopwords, algorithm, grid)
    store = store or default_store(spark)
    store.save(router, build_id=build_id, publish=True)
    values["rows_unlabelled"] = float(unlabelled)
    report = report_frame(spark, build_id, algorithm, values)
    append_report(report, report_table or default_report_table(spark))
    return report, router


def train_model(
    spark: SparkSession,
    tables_dir: str,
    algorithm: str = DEFAULT_ALGORITHM,
    build_id: int | None = DEFAULT_BUILD_ID,
    stopwords: list[str] | None = None,
) -> DataFrame:
    """Retrain the router end to end and return the build report (nine metrics).

    An unknown algorithm is rejected before any data is read.
    """
    check_algorithm(algorithm)
    labeled = inputs.labeled(spark, tables_dir)
    words = stopwords if stopwords is not None else inputs.stopwords(spark, tables_dir)
    report, _ = build(spark, labeled, words, algorithm, build_id=build_id)
    return report


def build_report(spark: SparkSession, tables_dir: str, build_id: int = DEFAULT_BUILD_ID,
                 report_table: str | None = None) -> DataFrame:
    """Fit naive Bayes on all training rows and append its eight training metrics."""
    labeled = inputs.labeled(spark, tables_dir)
    words = inputs.stopwords(spark, tables_dir)
    unlabelled = count_unlabelled(labeled)
    training = training_rows(labeled, words)
    with cached(training.select("assignee", "_words")) as t:
        router = fit_router(t, "naive-bayes", words)
        values = training_metrics(router, t)
    values["rows_unlabelled"] = float(unlabelled)
    report = report_frame(spark, build_id, "naive-bayes", values)
    append_report(report, report_table or default_report_table(spark))
    return report


def cross_validate(spark: SparkSession, tables_dir: str, algorithm: str = DEFAULT_ALGORITHM,
                   grid: list[LearnerSettings] | None = None) -> DataFrame:
    """(setting, fold, f_measure, avg_f_measure, best) for 3-fold CV over ``grid``."""
    check_algorithm(algorithm)
    words = inputs.stopwords(spark, tables_dir)
    training = training_rows(inputs.labeled(spark, tables_dir), words)
    with cached(training.select("id", "assignee", "_words")) as rows:
        return run_cross_validation(spark, rows, algorithm, grid or [LearnerSettings()], words).scores


def smoothing_grid_search(spark: SparkSession, tables_dir: str, smoothings=(0.5, 1.0, 2.0),
                          buckets=(10_000,)) -> DataFrame:
    """(smoothing, num_features, avg_f_measure, best) for a naive Bayes grid."""
    words = inputs.stopwords(spark, tables_dir)
    training = training_rows(inputs.labeled(spark, tables_dir), words)
    grid = smoothing_grid(smoothings, buckets)
    with cached(training.select("id", "assignee", "_words")) as t:
        cv = run_cross_validation(spark, t, "naive-bayes", grid, words, refit=True)
    best = cv.best
    rows = [(s.smoothing, s.num_features, avg, s == best) for s, avg in cv.averages]
    schema = T.StructType(
        [
            T.StructField("smoothing", T.DoubleType()),
            T.StructField("num_features", T.IntegerType()),
            T.StructField("avg_f_measure", T.DoubleType()),
            T.StructField("best", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def compare_algorithms(spark: SparkSession, tables_dir: str, build_id: int = DEFAULT_BUILD_ID) -> DataFrame:
    """Training and cross-validated metrics of all four algorithms on the same corpus."""
    labeled = inputs.labeled(spark, tables_dir)
    words = inputs.stopwords(spark, tables_dir)
    reports = []
    for algorithm in ALGORITHMS:
        report, _ = build(spark, labeled, words, algorithm, build_id=build_id)
        reports.append(report.where(F.col("metric") != "rows_unlabelled"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("algorithm", "metric", "value")


def _fit_and_store(spark: SparkSession, tables_dir: str, algorithm: str):
    labeled = inputs.labeled(spark, tables_dir)
    words = inputs.stopwords(spark, tables_dir)
    training = training_rows(labeled, words)
    with cached(training.select("assignee", "_words")) as t:
        router = fit_router(t, algorithm, words)
    store = default_store(spark)
    store.save(router, publish=True)
    return router, training, store


def training_predictions(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    """(id, assignee, probability): a stored router's predictions, one row per training id."""
    router, training, _ = _fit_and_store(spark, tables_dir, algorithm)
    rows = training.dropDuplicates(["id"]).select("id", "_words")
    return predictions(router, rows, ["id"], from_words=True).select(
        "id", F.col("predicted").alias("assignee"), "probability"
    )


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Gini tree, depth at most 5, 32 bins: its training predictions."""
    return training_predictions(spark, tables_dir, "decision-tree")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty bootstrapped Gini trees, depth at most 5: their training predictions."""
    return training_predictions(spark, tables_dir, "random-forest")


def train_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unregularised logistic regression per assignee: training predictions by margin."""
    return training_predictions(spark, tables_dir, "one-vs-rest")


def one_vs_rest_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, assignee, probability, margin) for open tickets under the one-vs-rest router."""
    router, _, _ = _fit_and_store(spark, tables_dir, "one-vs-rest")
    scored = router.score(inputs.open_tickets(spark, tables_dir))
    margin = F.element_at(router.margins(), F.col(PREDICTION).cast("int") + 1)
    return scored.select(
        "id", F.col(PREDICTED).alias("assignee"), F.col(CONFIDENCE).alias("probability"), margin.alias("margin")
    )


def route_tickets_any_algorithm(spark: SparkSession, tables_dir: str, algorithm: str = "random-forest") -> DataFrame:
    """Route open tickets with a stored decision-tree, random-forest or one-vs-rest router."""
    if algorithm == "naive-bayes":
        raise ValueError("use route_tickets for the naive Bayes router")
    _, _, store = _fit_and_store(spark, tables_dir, algorithm)
    loaded = store.load_named(algorithm)
    return route(loaded, inputs.open_tickets(spark, tables_dir), loaded.version)


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(assignee, label_index, log_prior) of a naive Bayes router after a save and reload."""
    router, _, store = _fit_and_store(spark, tables_dir, "naive-bayes")
    loaded = store.load(router.version)
    pi = loaded.learner_model.pi.toArray().tolist()
    rows = [(label, float(k), float(pi[k])) for k, label in enumerate(loaded.labels)]
    return spark.createDataFrame(rows, "assignee string, label_index double, log_prior double")


class CurrentModel:
    """The router in use; loading a missing name reports it and keeps the current one."""

    def __init__(self, store: ModelStore, router: Router | None = None):
        self.store = store
        self.router = router

    def load(self, name: str) -> bool:
        found = self.store.load_named(name)
        if found is None:
            log.warning("no stored model named %r; keeping the current model", name)
            return False
        if found.version is not None:
            self.store.publish(found.version)
        self.router = found
        return True


def model_load(spark: SparkSession, tables_dir: str, name: str = "naive-bayes") -> DataFrame:
    """Load a stored router by name and route open tickets: (id, assignee, probability)."""
    _fit_and_store(spark, tables_dir, "naive-bayes")
    current = CurrentModel(default_store(spark))
    if not current.load(name):
        return spark.createDataFrame([], "id bigint, assignee string, probability double")
    routed = route(current.router, inputs.open_tickets(spark, tables_dir))
    return routed.select("id", "assignee", "probability")
