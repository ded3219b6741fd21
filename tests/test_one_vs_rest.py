"""One-vs-rest regressions against plain numpy."""

import numpy as np
from pyspark.ml.linalg import Vectors

from deskroute.operators.one_vs_rest import ENTRIES, SparseRows, fit_one_vs_rest
from deskroute.operators.router import margin_function


def test_fit_lowers_every_loss_and_leaves_out_settled_classes(spark, monkeypatch):
    draw = np.random.default_rng(5)
    width, classes = 30, 6
    labels = draw.integers(0, classes, 300)
    x = (draw.random((300, width)) < 0.1) * draw.integers(1, 4, (300, width)) * 1.0
    x[np.arange(300), labels] += draw.integers(0, 9, 300)
    x[7] = 0.0
    rows = [(int(k), Vectors.sparse(width, {int(j): float(row[j]) for j in np.flatnonzero(row)})) for k, row in zip(labels, x)]
    shared, share = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: shared.append(value) or share(value))
    frame = spark.createDataFrame(rows, ["label", "features"]).repartition(3)
    weights = fit_one_vs_rest(frame, "label", "features", classes, width, max_iter=40, tol=0.02)
    assert weights.shape == (width + 1, classes)

    margins = x @ weights[:-1] + weights[-1]
    own = labels[:, None] == np.arange(classes)
    losses = (np.logaddexp(0.0, margins) - own * margins).mean(axis=0)
    assert (losses < 0.8 * np.log(2)).all()
    assert (margins.argmax(axis=1) == labels).mean() > 0.8
    columns = [value[0].shape[1] for value in shared]
    assert columns[0] == classes and min(columns) < classes

    entries = [(i, np.flatnonzero(row).tolist(), row[np.flatnonzero(row)].tolist()) for i, row in enumerate(x)]
    score = margin_function(spark, weights)
    found = spark.createDataFrame(entries, "n int, i array<int>, v array<double>").select("n", score("i", "v").alias("m")).collect()
    assert np.allclose([r.m for r in sorted(found)], margins)


def test_sparse_rows_are_multiplied_at_the_cost_of_their_entries():
    draw = np.random.default_rng(6)
    rows, width = 3000, 9000
    lengths = draw.poisson(20, rows)
    lengths[:3] = 0, 5000, 1
    columns = np.concatenate([np.sort(draw.choice(width, n, replace=False)) for n in lengths])
    values, table = draw.normal(size=len(columns)), draw.normal(size=(width, 4))
    sparse = SparseRows.of(lengths, columns, values)
    expected = np.zeros((rows, 4))
    np.add.at(expected, np.repeat(np.arange(rows), lengths), values[:, None] * table[columns])
    assert np.allclose(sparse.times(table), expected)
    sizes = [places.size for _, places, _ in sparse.groups]
    assert sum(sizes) < 1.2 * len(columns)
    assert sorted(sizes)[-2] <= ENTRIES and max(sizes) == 5000
    assert SparseRows.of(lengths[:1], columns[:0], values[:0]).times(table).tolist() == [[0.0] * 4]
