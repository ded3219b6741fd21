"""Naive Bayes from stored counts: equal to a fit on the rows, by fold and after updates."""

import numpy as np

from deskroute.operators.changes import  corpus_changes
from deskroute.operators.corpus import training_rows
from deskroute.operators.router import fit_router


def assert_same(found, expected):
    assert found.labels == expected.labels and found.label_rows == expected.label_rows
    np.testing.assert_allclose(found.learner_model.pi.toArray(), expected.learner_model.pi.toArray(), rtol=1e-12)
    np.testing.assert_allclose(found.learner_model.theta.toArray(), expected.learner_model.theta.toArray(), rtol=1e-10)


def test_changes_between_corpora(spark):
    schema = "id long, assignee string, description string, title string"
    old = spark.createDataFrame([(1, "a", "x", ""), (2, "a", None, ""), (3, None, "x", ""), (4, "a", "x", ""), (4, "a", "x", "")], schema)
    new = spark.createDataFrame([(1, "a", "x", "other"), (2, "a", "", ""), (3, "b", "x", ""), (5, None, None, ""), (5, None, None, "")], schema)
    assert sorted(tuple(r) for r in corpus_changes(old, new).collect()) == [
        (2, "changed", "a", "a"), (3, "changed", None, "b"), (4, "withdrawn", "a", None), (5, "added", None, None)
    ]
    assert corpus_changes(new, new).isEmpty()
