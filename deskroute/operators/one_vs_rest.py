"""One binary logistic regression for each office, all of them fitted in the same passes.

Fitting them one after another takes a Spark job for each office and iteration. Here a pass gives
the gradients of all offices at once, and L-BFGS steps of all of them are taken together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.vectors import vector_entries

#: Rows whose gradients are computed together, and entries that are multiplied at once.
ROWS, ENTRIES = 4096, 1024
#: Earlier steps that L-BFGS remembers, and step lengths it tries at most.
MEMORY, LENGTHS = 10, 8


@dataclass
class SparseRows:
    """Sparse rows in groups of about equal length: (row numbers, columns, values), filled up with zeros.

    A group is multiplied at the cost of its entries, however many columns there are. It has at
    most ``ENTRIES`` of them unless it is a single row.
    """

    count: int
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Group rows that stand one after another in ``columns`` and ``values``."""
        begins = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 1) :]
        groups, a = [], 0
        while a < len(order):
            sizes = lengths[order[a : a + ENTRIES]]
            b = a + max(1, int(np.searchsorted(sizes * np.arange(1, len(sizes) + 1), ENTRIES, "right")))
            rows = order[a:b]
            place = np.arange(lengths[rows[-1]])
            filled = place < lengths[rows][:, None]
            at = np.where(filled, begins[rows][:, None] + place, 0)
            groups.append((rows.astype(np.int32), columns[at].astype(np.int32), np.where(filled, values[at], 0).astype(values.dtype)))
            a = b
        return cls(len(lengths), groups)

    def times(self, table: np.ndarray) -> np.ndarray:
        """The product with a dense table that has a row for each column."""
        out = np.zeros((self.count, table.shape[1]), table.dtype)
        room = np.empty((max((columns.size for _, columns, _ in self.groups), default=0), table.shape[1]), table.dtype)
        for rows, columns, values in self.groups:
            met = room[: columns.size]
            np.take(table, columns.ravel(), axis=0, out=met, mode="clip")
            out[rows] = np.matmul(values[:, None, :], met.reshape(*columns.shape, -1))[:, 0]
        return out


@dataclass
class Chunk:
    """Up to ``ROWS`` training rows, both by row and by feature (``used``: those that occur)."""

    labels: np.ndarray
    used: np.ndarray
    by_row: SparseRows
    by_feature: SparseRows


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (label, indices, values) into pickled chunks."""
    for batch in batches:
        packed = []
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            lengths = np.asarray(part["i"].value_lengths()).astype(np.int64)
            features, values = part["i"].flatten().to_numpy(), part["v"].flatten().to_numpy()
            order = np.argsort(features, kind="stable")
            used, times = np.unique(features, return_counts=True)
            by_feature = SparseRows.of(times, np.repeat(np.arange(len(lengths)), lengths)[order], values[order])
            labels = part["label"].to_numpy().astype(np.int64)
            packed.append(pickle.dumps(Chunk(labels, used, SparseRows.of(lengths, features, values), by_feature), protocol=5))
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["chunk"])


def _add_moments(chunk: Chunk, sums: np.ndarray) -> None:
    """Add the values of each feature and their squares; the row before the last counts rows."""
    for features, _, values in chunk.by_feature.groups:
        sums[chunk.used[features]] += np.column_stack([values.sum(axis=1), (values**2).sum(axis=1)])
    sums[-2, 0] += len(chunk.labels)


def _add_losses(chunk: Chunk, sums: np.ndarray, weights: np.ndarray, column: np.ndarray) -> None:
    """Add a chunk's gradients to ``sums``, and to its last row the losses.

    ``weights`` has a row for each feature and one for the intercepts, and a column for each class
    that is looked at; ``column`` says which, or -1 for the other classes.
    """
    margins = chunk.by_row.times(weights)
    margins += weights[-1]
    own = column[chunk.labels]
    at = np.flatnonzero(own >= 0)
    own = own[at]
    small = np.exp(-np.abs(margins))
    sums[-1] += (np.maximum(margins, 0.0) + np.log1p(small)).sum(axis=0)
    np.subtract.at(sums[-1], own, margins[at, own])
    error = np.where(margins >= 0, 1.0, small) / (1.0 + small)
    error[at, own] -= 1
    sums[chunk.used] += chunk.by_feature.times(error)
    sums[-2] += error.sum(axis=0)


def _directions(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """L-BFGS directions of all classes from their earlier (step, gradient change) pairs."""
    dot = lambda a, b: np.einsum("fc,fc->c", a, b)
    safe = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 1e-300)
    found, kept = gradient.copy(), []
    for step, change in reversed(steps):
        share = safe(dot(step, found), dot(step, change))
        kept.append(share)
        found -= share * change
    if steps:
        scale = safe(dot(*steps[-1]), dot(steps[-1][1], steps[-1][1]))
        found *= np.where(scale > 0, scale, 1.0)
    for (step, change), share in zip(steps, reversed(kept)):
        found += (share - safe(dot(change, found), dot(step, change))) * step
    return -found


def fit_one_vs_rest(rows: DataFrame, label: str, features: str, classes: int, width: int, max_iter: int = 10, tol: float = 1e-6) -> np.ndarray:
    """Weights of (``width`` features and an intercept) x ``classes``, without regularisation.

    Features are scaled by their standard deviation while fitting. A class stops when an iteration
    improves its loss by less than ``tol`` of it. Tasks add up their gradients in a tree, so the
    driver gets a few arrays of this size for each pass.
    """
    entries = vector_entries(features, "i", "v")
    flat = rows.select(F.col(label).cast("double").alias("label"), entries["i"].alias("i"), entries["v"].alias("v"))
    chunks = flat.mapInArrow(_chunks, "chunk binary").rdd.map(lambda row: bytes(row.chunk)).persist(StorageLevel.MEMORY_AND_DISK)
    context = rows.sparkSession.sparkContext

    def total(begin, columns: int, kept: np.ndarray) -> np.ndarray:
        """The ``kept`` rows of what all chunks add up to; each task begins once."""

        def added(part):
            add, sums = None, None
            for chunk in part:
                if add is None:
                    add, sums = begin(), np.zeros((width + 2, columns))
                add(pickle.loads(chunk), sums)
            return [] if add is None else [sums[kept]]

        return chunks.mapPartitions(added).treeReduce(np.add)

    try:
        sums = total(lambda: _add_moments, 2, np.arange(width + 2))
        n = sums[-2, 0]
        deviation = np.sqrt(np.maximum(sums[:-2, 1] / n - (sums[:-2, 0] / n) ** 2, 0.0) * n / max(n - 1, 1))
        # A feature that is the same in all rows has no weight, so only the others are moved around.
        varied = np.flatnonzero(deviation > 0)
        scale = np.append(1.0 / deviation[varied], 1.0)[:, None]
        kept = np.append(varied, [width, width + 1])

        def evaluate(weights: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Losses and gradients of the chosen classes."""
            column = np.full(classes, -1)
            column[chosen] = np.arange(len(chosen))
            shared = context.broadcast((weights[:, chosen] * scale, column))

            def begin():
                learned, column = shared.value
                # Tasks pick single features, so each must lie in one piece of memory.
                every = np.zeros((width + 1, learned.shape[1]))
                every[kept[:-1]] = learned
                return lambda chunk, sums: _add_losses(chunk, sums, every, column)

            found = total(begin, len(chosen), kept) / n
            shared.destroy()
            return found[-1], found[:-1] * scale

        weights = np.zeros((len(scale), classes))
        loss, gradient = evaluate(weights, np.arange(classes))
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        running = np.ones(classes, dtype=bool)
        for _ in range(max_iter):
            direction = _directions(gradient, steps) * running
            slope = (direction * gradient).sum(axis=0)
            uphill = slope >= 0
            direction[:, uphill], slope[uphill] = -(gradient * running)[:, uphill], -((gradient * running) ** 2).sum(axis=0)[uphill]
            length = np.ones(classes) if steps else 1.0 / np.maximum(np.sqrt((gradient**2).sum(axis=0)), 1e-12)
            new_loss, new_gradient = loss.copy(), gradient.copy()
            # Only classes whose step was too long are looked at again.
            open_classes = running.copy()
            for _ in range(LENGTHS):
                chosen = np.flatnonzero(open_classes)
                new_loss[chosen], new_gradient[:, chosen] = evaluate(weights + length * direction, chosen)
                open_classes &= new_loss > loss + 1e-4 * length * slope
                if not open_classes.any():
                    break
                length = np.where(open_classes, length / 2, length)
            else:
                running &= ~open_classes
                length = np.where(open_classes, 0.0, length)
                new_loss = np.where(open_classes, loss, new_loss)
                new_gradient = np.where(open_classes, gradient, new_gradient)
            steps = [*steps[1 - MEMORY :], (length * direction, new_gradient - gradient)]
            weights = weights + length * direction
            running &= loss - new_loss > tol * np.abs(loss)
            loss, gradient = new_loss, new_gradient
            if not running.any():
                break
        out = np.zeros((width + 1, classes))
        out[kept[:-1]] = weights * scale
        return out
    finally:
        chunks.unpersist()
