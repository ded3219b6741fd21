"""Classification trees and forests on sparse features, grown level by level.

All trees grow in the same passes over the rows. A pass finds the node that each row has reached
and counts, for every open node, feature and range of values, the rows of each office. Only stored
values are counted: what is missing from a node's total are zeros. So a pass takes time for the
words of the tickets, not for all hash buckets, and its counts are compared feature by feature in
different tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskroute.functions.vectors import vector_entries

#: Rows that are looked at together.
ROWS = 4096
#: A task adds up its counts when it holds so many of them.
HELD = 1 << 22
#: Numbers in the largest table of counts by office that a task makes.
CELLS = 1 << 22


@dataclass
class Trees:
    """Nodes of one or more trees; the first ``roots`` are their roots.

    A row goes from an inner node to ``left``, or to the node after it if its value of ``feature``
    is above ``bound``. Leaves have feature -1. ``shares`` has each office's share of a node's rows.
    """

    roots: int
    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    shares: np.ndarray

    def reached(self, lengths: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The node where each of some sparse rows ends in each tree (rows x trees)."""
        used, column = np.unique(self.feature, return_inverse=True)
        place = np.searchsorted(used, features).clip(max=len(used) - 1)
        known = used[place] == features
        table = np.zeros((len(lengths), len(used)), dtype=values.dtype)
        table[np.repeat(np.arange(len(lengths)), lengths)[known], place[known]] = values[known]
        row = np.arange(len(lengths))[:, None]
        node = np.tile(np.arange(self.roots), (len(lengths), 1))
        while (inner := self.feature[node] >= 0).any():
            node = np.where(inner, self.left[node] + (table[row, column[node]] > self.bound[node]), node)
        return node

    def probabilities(self, lengths: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Mean share of each office over the trees (rows x offices)."""
        out, ends = np.zeros((len(lengths), self.shares.shape[1])), np.concatenate([[0], np.cumsum(lengths)])
        for a in range(0, len(lengths), ROWS):
            b = min(a + ROWS, len(lengths))
            node = self.reached(lengths[a:b], features[ends[a] : ends[b]], values[ends[a] : ends[b]])
            for tree in range(self.roots):
                out[a:b] += self.shares[node[:, tree]]
        return out / self.roots


def value_bounds(rows: DataFrame, features: str, width: int, max_bins: int) -> np.ndarray:
    """Bounds between the ranges of each feature's values: ``max_bins`` - 1 x ``width``, the unused ones infinite.

    Zero has a range of its own. A feature with few values has one range for each; others are cut
    into ranges of about equally many rows. Values must not be negative.
    """
    stored = rows.select(F.inline(vector_entries(features, "i", "v"))).where("v > 0").groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    feature = Window.partitionBy("i")
    in_order = feature.orderBy("v")
    ranked = stored.select(
        "i", "v", F.row_number().over(in_order).alias("rank"), F.count(F.lit(1)).over(feature).alias("values"),
        (F.sum("n").over(in_order) - F.col("n")).alias("below"), F.sum("n").over(feature).alias("all"), F.lag("v", 1, 0.0).over(in_order).alias("last"),
    )
    cuts = max_bins - 1
    part = F.when(F.col("values") <= cuts, F.col("rank") - 1).otherwise(F.floor(F.col("below") * cuts / F.col("all")))
    found = ranked.withColumn("part", part.cast("int")).groupBy("i", "part").agg(F.min((F.col("v") + F.col("last")) / 2).alias("bound")).toArrow()
    bounds = np.full((cuts, width), np.inf)
    bounds[found["part"].to_numpy(), found["i"].to_numpy()] = found["bound"].to_numpy()
    return np.sort(bounds, axis=0)


class BinnedRows:
    """Training rows with each value replaced by the number of its range, kept for any number of fits."""

    def __init__(self, rows: DataFrame, label: str, features: str, classes: int, width: int, max_bins: int):
        self.classes, self.width, self.bins = classes, width, max_bins
        self.bounds = value_bounds(rows, features, width, max_bins)
        self.context = rows.sparkSession.sparkContext
        shared = self.context.broadcast(self.bounds[np.isfinite(self.bounds).any(axis=1)])

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                chunks = []
                for a in range(0, len(whole), ROWS):
                    batch = whole.slice(a, ROWS)
                    lengths = np.asarray(pa.compute.list_value_length(batch["i"])).astype(np.int32)
                    numbers, values = batch["i"].flatten().to_numpy().astype(np.int32), batch["v"].flatten().to_numpy()
                    bins = np.zeros(len(values), dtype=np.int32)
                    above = np.arange(len(values))
                    for bound in shared.value:
                        above = above[values[above] > bound[numbers[above]]]
                        bins[above] += 1
                    head = np.array([len(batch), len(values)], dtype=np.int32)
                    chunks.append(b"".join(x.tobytes() for x in (head, batch["label"].to_numpy().astype(np.int32), lengths, numbers, bins)))
                yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.binary())], ["chunk"])

        entries = vector_entries(features, "i", "v")
        flat = rows.select(F.col(label).cast("int").alias("label"), entries["i"].alias("i"), entries["v"].alias("v"))
        self.chunks: RDD = flat.mapInArrow(packed, "chunk binary").rdd.map(lambda row: bytes(row.chunk))
        self.chunks.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.chunks.unpersist()


def _unpack(chunk: bytes) -> tuple[np.ndarray, ...]:
    """Labels, row lengths, features and ranges."""
    numbers = np.frombuffer(chunk, np.int32)
    n, entries = numbers[:2]
    return tuple(np.split(numbers[2:], [n, 2 * n, 2 * n + entries]))


def _times(chunk: bytes, rows: int, trees: int, seed: int | None) -> np.ndarray:
    """How often each tree's sample has each row (once without a seed); the same in every pass."""
    if seed is None:
        return np.ones((rows, trees), dtype=np.int64)
    return np.random.default_rng([seed, zlib.crc32(chunk)]).poisson(1.0, (rows, trees))


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _gini(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of each row, taken office by office as MLlib does, so that near ties fall alike."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.subtract.reduce(shares**2, axis=1, initial=1.0)


def _best_splits(keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, width: int, bins: int) -> dict[int, tuple]:
    """The split of each open node that lowers Gini impurity most: {node: (gain, -feature, -range, rows above)}.

    A key is made of open node, feature, range and office, in this order; keys are sorted.
    """
    classes = totals.shape[1]
    best: dict[int, tuple] = {}
    cell, office = np.divmod(keys, classes)
    ends = np.append(np.flatnonzero(np.diff(cell // bins, prepend=-1)), len(keys))  # of each node's features
    i = 0
    while i < len(ends) - 1:
        # As many whole features as fit into a table, or one.
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + CELLS // classes, "right")) - 1)
        a, b, i = ends[i], ends[j], j
        cells, row = np.unique(cell[a:b], return_inverse=True)
        above = np.zeros((len(cells) + 1, classes))
        above[row, office[a:b]] = counts[a:b]
        above = np.cumsum(above[::-1], axis=0)[::-1]
        group = cells // bins
        above = above[:-1] - above[np.searchsorted(group, group, "right")]
        node = group // width
        below = totals[node] - above
        n_above, n_below = above.sum(axis=1), below.sum(axis=1)
        n = n_above + n_below
        gain = _gini(totals)[node] - n_below / n * _gini(below) - n_above / n * _gini(above)
        gain[n_below == 0] = 0.0
        order = np.lexsort((cells, -gain, node))
        for at in order[np.flatnonzero(np.diff(node[order], prepend=-1))]:
            if gain[at] > 0:
                split = float(gain[at]), -int(group[at] % width), -int(cells[at] % bins), above[at]
                k = int(node[at])
                best[k] = max(best.get(k, split), split, key=lambda s: s[:3])
    return best


def fit_trees(rows: BinnedRows, trees: int = 1, max_depth: int = 5, seed: int | None = None) -> Trees:
    """Grow Gini trees to ``max_depth`` at most, with one row or more in every leaf.

    With a ``seed`` they are a random forest: each tree has its own bootstrap sample, and each node
    tries the square root of all features. Without, all rows and features count.
    """
    classes, width, bins, context = rows.classes, rows.width, rows.bins, rows.context
    parts = rows.chunks.getNumPartitions()

    def drawn(part: Iterator[bytes]) -> list[np.ndarray]:
        sums = np.zeros((trees, classes))
        for chunk in part:
            labels = _unpack(chunk)[0]
            times = _times(chunk, len(labels), trees, seed)
            for tree in range(trees):
                sums[tree] += np.bincount(labels, times[:, tree], classes)
        return [sums]

    counts = rows.chunks.mapPartitions(drawn).treeReduce(np.add)
    grown = Trees(trees, np.full(trees, -1), np.zeros(trees, dtype=np.int64), np.zeros(trees, dtype=np.int64), counts)
    opened = np.arange(trees)
    random = np.random.default_rng(seed)
    for _ in range(max_depth):
        opened = opened[(grown.shares[opened] > 0).sum(axis=1) > 1]
        if not len(opened):
            break
        tried = None if seed is None else np.array([random.choice(width, math.ceil(math.sqrt(width)), replace=False) for _ in opened])
        shared = context.broadcast((grown, opened, tried, grown.shares[opened]))

        def counted(part: Iterator[bytes]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
            grown, opened, tried, _ = shared.value
            number = np.full(len(grown.feature), -1)
            number[opened] = np.arange(len(opened))
            looked_at = np.full((len(opened), width), tried is None)
            if tried is not None:
                looked_at[np.arange(len(opened))[:, None], tried] = True
            keys, counts, held = [], [], 0

            def dealt():
                found, n = _added(keys, counts)
                to = found // (bins * classes) % width % parts
                order = np.argsort(to, kind="stable")
                ends = np.searchsorted(to[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(ends)).tolist():
                    own = order[ends[p] : ends[p + 1]]
                    yield p, (found[own], n[own])

            for chunk in part:
                labels, lengths, features, ranges = _unpack(chunk)
                node = number[grown.reached(lengths, features, ranges)]
                times = _times(chunk, len(labels), trees, seed)
                row = np.repeat(np.arange(len(labels)), lengths)
                for tree in range(trees):
                    of_row = np.where(times[:, tree] > 0, node[:, tree], -1)
                    own = of_row[row]
                    at = np.flatnonzero((own >= 0) & (ranges > 0) & looked_at[own, features])
                    key = (own[at] * width + features[at]) * bins + ranges[at]
                    keys.append(key * classes + labels[row[at]])
                    counts.append(times[row[at], tree])
                    held += len(at)
                if held >= HELD:
                    yield from dealt()
                    keys, counts, held = [], [], 0
            if held:
                yield from dealt()

        def compared(part: Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]) -> list[dict[int, tuple]]:
            found = [pair for _, pair in part]
            return [_best_splits(*_added(*zip(*found)), shared.value[3], width, bins)] if found else []

        best: dict[int, tuple] = {}
        for found in rows.chunks.mapPartitions(counted).partitionBy(parts, int).mapPartitions(compared).toLocalIterator():
            for node, split in found.items():
                best[node] = max(best.get(node, split), split, key=lambda s: s[:3])
        shared.destroy()
        split = sorted(best)
        nodes, first = opened[split], len(grown.feature)
        above = np.array([best[k][3] for k in split]).reshape(-1, classes)
        grown.feature[nodes] = [-best[k][1] for k in split]
        grown.bound[nodes] = [-best[k][2] - 1 for k in split]
        grown.left[nodes] = first + 2 * np.arange(len(split))
        children = np.stack([grown.shares[nodes] - above, above], axis=1).reshape(-1, classes)
        opened = np.arange(first, first + len(children))
        grown = Trees(
            trees, np.append(grown.feature, np.full(len(children), -1)), np.append(grown.bound, np.zeros(len(children), dtype=np.int64)),
            np.append(grown.left, np.zeros(len(children), dtype=np.int64)), np.concatenate([grown.shares, children]),
        )
    office = grown.shares.argmax(axis=1)
    for node in np.flatnonzero(grown.feature >= 0)[::-1]:  # children come after their parents
        children = slice(grown.left[node], grown.left[node] + 2)
        if (grown.feature[children] < 0).all() and len(set(office[children])) == 1:
            grown.feature[node] = -1  # a split that decides nothing
    inner = grown.feature >= 0
    bound = np.zeros(len(inner))
    bound[inner] = rows.bounds[grown.bound[inner], grown.feature[inner]]
    # A tree whose sample is empty has no opinion.
    total = grown.shares.sum(axis=1, keepdims=True)
    shares = np.where(total > 0, grown.shares / np.maximum(total, 1), 1.0 / classes)
    return Trees(trees, grown.feature, bound, grown.left, shares)
