from pyspark.sql import functions as F
from deskroute.plans import naive_bayes_jobs

PAIRS = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(1, 0), (2, 0), (2, 1), (2, 3)]


def test_training_metric_laws(spark, small):
    w = {r.metric: r.value for r in naive_bayes_jobs.weighted_metrics(spark, small).collect()}
    acc = naive_bayes_jobs.accuracy_percent(spark, small).first().accuracy_percent
    assert abs(w["weighted_recall"] - w["accuracy"]) < 1e-12
    assert abs(w["weighted_true_positive_rate"] - w["accuracy"]) < 1e-12
    assert abs(acc - 100 * w["accuracy"]) < 1e-9
    per = naive_bayes_jobs.per_assignee_metrics(spark, small).collect()
    n = sum(r.support for r in per)
    assert n == sum(r.predicted for r in per)
    assert abs(sum(r.support / n * r.recall for r in per) - w["accuracy"]) < 1e-9
    conf = naive_bayes_jobs.confusion_matrix(spark, small).collect()
    assert sum(r.rows for r in conf) == n
    diag = sum(r.rows for r in conf if r.true_assignee == r.predicted_assignee)
    assert abs(diag / n - w["accuracy"]) < 1e-12
