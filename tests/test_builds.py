import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from deskroute.operators.corpus import fit_label_order
from deskroute.operators.router import FEATURES, LABEL, LearnerSettings, PreparedTraining
from deskroute.operators.routing import route
from deskroute.operators.store import ModelStore
from deskroute.plans import builds, inputs
from deskroute.plans.models import fit_from_tables
from deskroute.session import run_dir
from deskroute.sources.tables import MIN_PARTITIONS, read_table


def test_unknown_algorithm_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        builds.train_model(spark, "/nonexistent-folder", algorithm="logistic-regression")


def test_save_load_round_trip_and_versions(spark, small):
    store = ModelStore(spark, run_dir(spark, "store_test"))
    router = fit_from_tables(spark, small).router
    v1 = store.save(router)
    v2 = store.save(router)
    assert (v1, v2) == (1, 2)
    loaded = store.load(v2)
    assert loaded.labels == router.labels and loaded.stopwords == router.stopwords
    tickets = read_table(spark, small, "open_ticket")
    a = {r.id: (r.assignee, r.probability) for r in route(router, tickets).collect()}
    b = {r.id: (r.assignee, r.probability) for r in route(loaded, tickets).collect()}
    assert a == b
    assert store.load_named("no-such-model") is None
    assert store.current_version() == 2


@pytest.mark.parametrize("algorithm", ["decision-tree", "random-forest"])
def test_tree_routers_laws(spark, small, algorithm):
    fitted = fit_from_tables(spark, small, algorithm)
    out = builds.training_predictions(spark, small, algorithm).collect()
    labels = set(fitted.router.labels)
    k = len(labels)
    assert all(r.assignee in labels and 1.0 / k - 1e-12 <= r.probability <= 1.0 for r in out)
    again = builds.training_predictions(spark, small, algorithm).collect()
    assert sorted(out) == sorted(again)


def test_build_report_rows(spark, small):
    report = {r.metric: r.value for r in builds.build_report(spark, small).collect()}
    assert len(report) == 8
    labeled = read_table(spark, small, "labeled_ticket")
    assert report["rows_unlabelled"] == labeled.where(F.col("assignee").isNull()).count()
    assert abs(report["accuracy_percent"] - 100 * report["accuracy"]) < 1e-9


def test_one_vs_rest_scores_with_its_weights(spark, small):
    router = fit_from_tables(spark, small, "one-vs-rest").router
    store = ModelStore(spark, run_dir(spark, "store_test"))
    loaded = store.load(store.save(router))
    assert (loaded.weights == router.weights).all()
    for r in loaded.score(read_table(spark, small, "open_ticket")).collect():
        margins = r._features.dot(router.weights[:-1]) + router.weights[-1]
        assert max(abs(a - b) for a, b in zip(margins, r._raw)) < 1e-9
        assert r._predicted == router.labels[margins.argmax()]
        assert 1.0 / len(router.labels) - 1e-12 <= r._confidence <= 1.0


def test_one_vs_rest_fits_as_well_as_single_regressions(spark, small):
    words = inputs.stopwords(spark, small)
    training = inputs.training(spark, small).select("assignee", "_words").cache()
    prepared = PreparedTraining(training, fit_label_order(training))
    weights = prepared.fit("one-vs-rest", words, LearnerSettings()).weights
    rows = prepared.rows.collect()
    for k in (0, 3):
        own = np.array([r[LABEL] == k for r in rows], dtype=float)
        single = LogisticRegression(featuresCol=FEATURES, labelCol="own", maxIter=10, tol=1e-6, regParam=0.0)
        model = single.fit(prepared.rows.withColumn("own", (F.col(LABEL) == k).cast("double")))

        def loss(coefficients, intercept):
            margins = np.array([r[FEATURES].dot(coefficients) for r in rows]) + intercept
            return (np.logaddexp(0, margins) - own * margins).mean()

        assert loss(weights[:-1, k], weights[-1, k]) < 1.5 * loss(model.coefficients.toArray(), model.intercept) + 0.01


def test_train_model_reports_what_build_report_does(spark, small):
    trained = {r.metric: r.value for r in builds.train_model(spark, small).collect()}
    report = {r.metric: r.value for r in builds.build_report(spark, small).collect()}
    assert trained.keys() - report.keys() == {"cv_f_measure"}
    assert all(trained[name] == pytest.approx(value, abs=1e-12) for name, value in report.items())


def test_loading_a_missing_model_keeps_the_current_one(spark, small):
    store = ModelStore(spark, run_dir(spark, "store_test"))
    router = fit_from_tables(spark, small).router
    store.save(router)
    current = builds.CurrentModel(store)
    assert current.load("naive-bayes") and current.router.version == 1
    in_use = current.router
    assert not current.load("no-such-model") and current.router is in_use


def test_scan_requires_training_columns(spark, small):
    from deskroute.sources.tables import scan_tickets

    target = f"{run_dir(spark, 'missing_column_test')}/t"
    read_table(spark, small, "labeled_ticket").drop("assignee").write.parquet(target)
    with pytest.raises(ValueError, match="assignee"):
        scan_tickets(spark, target)
    full = scan_tickets(spark, f"{small}/labeled_ticket.parquet")
    assert full.count() == read_table(spark, small, "labeled_ticket").count()
    assert full.rdd.getNumPartitions() >= MIN_PARTITIONS


def test_route_with_stored_tree_router(spark, small):
    first = builds.route_tickets_any_algorithm(spark, small, "decision-tree")
    labels = set(fit_from_tables(spark, small, "decision-tree").router.labels)
    rows = first.collect()
    assert len(rows) == read_table(spark, small, "open_ticket").count()
    assert all(r.assignee in labels and 1.0 / len(labels) - 1e-12 <= r.probability <= 1.0 for r in rows)
    again = builds.route_tickets_any_algorithm(spark, small, "decision-tree").collect()
    strip = lambda rs: sorted((r.id, r.assignee, r.probability) for r in rs)
    assert strip(rows) == strip(again)
