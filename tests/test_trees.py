import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from deskroute.operators import trees
from deskroute.operators.trees import BinnedRows, fit_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up tickets: 5 offices, 40 words, some of them counted more than once."""
    random = np.random.default_rng(5)
    made = []
    for _ in range(3000):
        office = int(random.integers(5))
        words = {int(w): float(n) for w, n in zip(random.integers(0, 40, 6) // (1 + office % 3), random.integers(1, 4, 6))}
        made.append((float(office), Vectors.sparse(50, words)))
    return spark.createDataFrame(made, ["label", "features"]).repartition(3).cache()


def sparse(rows):
    vectors = [r.features for r in rows.collect()]
    return np.array([len(v.indices) for v in vectors]), np.concatenate([v.indices for v in vectors]), np.concatenate([v.values for v in vectors])


def test_a_tree_is_the_one_that_mllib_grows(rows):
    grown = fit_trees(BinnedRows(rows, "label", "features", 5, 50, 32), max_depth=3)
    expected = DecisionTreeClassifier(maxDepth=3, maxBins=32).fit(rows).transform(rows).collect()
    found = grown.probabilities(*sparse(rows))
    np.testing.assert_allclose(found, [r.probability.toArray() for r in expected], atol=1e-12)


def test_splits_are_the_same_in_small_tables(monkeypatch):
    random = np.random.default_rng(1)
    keys = np.unique(random.integers(0, 2 * 10 * 4 * 3, 150))
    keys = keys[keys // 3 % 4 > 0]
    counts, totals = random.integers(1, 5, len(keys)), np.full((2, 3), 60.0)
    whole = trees._best_splits(keys, counts, totals, 10, 4)
    monkeypatch.setattr(trees, "CELLS", 3)
    parts = trees._best_splits(keys, counts, totals, 10, 4)
    assert {k: s[:3] for k, s in whole.items()} == {k: s[:3] for k, s in parts.items()} and len(whole) == 2


def test_a_feature_with_many_values_is_cut_into_equal_ranges(spark):
    rows = spark.createDataFrame([(float(k > 70), Vectors.sparse(1, {0: float(k)})) for k in range(1, 101)], ["label", "features"])
    binned = BinnedRows(rows, "label", "features", 2, 1, 11)
    assert binned.bounds[:, 0].tolist() == [0.5, *(10 * k + 0.5 for k in range(1, 10))]
    grown = fit_trees(binned)
    assert (grown.feature[0], grown.bound[0], len(grown.feature)) == (0, 70.5, 3)


def test_a_forest_has_different_trees_and_is_the_same_again(rows):
    binned = BinnedRows(rows, "label", "features", 5, 50, 32)
    first, again = (fit_trees(binned, trees=6, max_depth=4, seed=3) for _ in range(2))
    assert (first.feature == again.feature).all() and (first.shares == again.shares).all()
    assert len({tuple(first.shares[k]) for k in range(6)}) == 6
    found = first.probabilities(*sparse(rows))
    np.testing.assert_allclose(found.sum(axis=1), 1.0)
    labels = np.array([r.label for r in rows.collect()])
    assert (found.argmax(axis=1) == labels).mean() > 0.3
