"""The router: a fitted MLlib pipeline from ticket text to an office and a confidence.

A router is one ``PipelineModel`` whose stages are

1. a ``SQLTransformer`` holding the cleaner and its stop list (text -> ``_words``),
2. ``HashingTF`` (MurmurHash3 x86-32, seed 42, non-negative modulo the bucket count),
3. ``IDFModel`` with ``ln((N + 1) / (df + 1))`` weights and no length normalisation,
4. the learner's model (naive Bayes; trees and one-vs-rest weights are kept beside the pipeline
   instead),
5. ``IndexToString`` holding the label order (class number -> assignee).

The pipeline is self-contained: saving it keeps the stop list and label order, and
``transform`` works on batch and streaming frames alike. Every stage is JVM-side; trees and
one-vs-rest weights are applied by an Arrow function.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock

import numpy as np
import pyarrow as pa

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import IDF, HashingTF, IndexToString, SQLTransformer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute import ALGORITHMS, DEFAULT_SEED, NUM_BUCKETS
from deskroute.functions.text import clean_tokens_sql
from deskroute.functions.vectors import as_array, element, vector_entries
from deskroute.operators.corpus import fit_label_order
from deskroute.operators.one_vs_rest import SparseRows, fit_one_vs_rest
from deskroute.operators.trees import BinnedRows, Trees, fit_trees

WORDS, TF, FEATURES, LABEL = "_words", "_tf", "_features", "_label"
RAW, PROBABILITY, PREDICTION, PREDICTED = "_raw", "_probability", "_prediction", "_predicted"
CONFIDENCE = "_confidence"
INTERNAL_COLUMNS = (WORDS, TF, FEATURES, LABEL, RAW, PROBABILITY, PREDICTION, PREDICTED, CONFIDENCE)


def check_algorithm(algorithm: str) -> str:
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; expected one of {', '.join(ALGORITHMS)}"
        )
    return algorithm


@dataclass
class LearnerSettings:
    """Learner parameters; the defaults are the router's standard settings."""

    num_features: int = NUM_BUCKETS
    smoothing: float = 1.0
    max_depth: int = 5
    max_bins: int = 32
    num_trees: int = 20
    max_iter: int = 10
    tol: float = 1e-6
    seed: int = DEFAULT_SEED

    def describe(self, algorithm: str) -> str:
        names = {
            "naive-bayes": ("smoothing",),
            "decision-tree": ("max_depth", "max_bins", "seed"),
            "random-forest": ("num_trees", "max_depth", "max_bins", "seed"),
            "one-vs-rest": ("max_iter", "tol"),
        }[algorithm]
        return ",".join(f"{name}={getattr(self, name)}" for name in ("num_features", *names))


def make_learner(algorithm: str, s: LearnerSettings):
    common = dict(featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION)
    if algorithm == "naive-bayes":
        return NaiveBayes(
            smoothing=s.smoothing,
            modelType="multinomial",
            probabilityCol=PROBABILITY,
            rawPredictionCol=RAW,
            **common,
        )
    raise ValueError(f"{algorithm!r} has no MLlib learner")


def cleaning_stage(stopwords: list[str], text_col: str = "description") -> SQLTransformer:
    """The cleaner as a pipeline stage: adds ``_words``, the cleaned text's tokens."""
    tokens = clean_tokens_sql(f"`{text_col}`", stopwords)
    return SQLTransformer(statement=f"SELECT *, {tokens} AS {WORDS} FROM __THIS__")


@dataclass
class Router:
    model: PipelineModel
    algorithm: str
    labels: list[str]
    stopwords: list[str] = field(default_factory=list)
    num_features: int = NUM_BUCKETS
    version: int | None = None
    label_rows: list[int] = field(default_factory=list)
    #: Of a one-vs-rest router: a column for each class, a row for each bucket and one for intercepts.
    weights: np.ndarray | None = field(default=None, repr=False, compare=False)
    trees: Trees | None = field(default=None, repr=False, compare=False)
    _score_function: Callable | None = field(default=None, init=False, repr=False, compare=False)

    @property
    def learner_model(self):
        return self.model.stages[3]

    @property
    def idf_model(self):
        return self.model.stages[2]

    def margins(self) -> Column:
        """Per-class margins ``b_k + w_k . x`` of a one-vs-rest router, as ``array<double>``."""
        return F.col(RAW)

    def score(self, tickets: DataFrame, from_words: bool = False) -> DataFrame:
        """Add the predicted assignee (``_predicted``) and its confidence (``_confidence``).

        Ties between classes go to the lower class number. For one-vs-rest, which has no
        class probabilities, the confidence is ``s(m_pred) / sum_k s(m_k)`` over the
        margins ``m_k`` with the logistic function ``s``; it ranks, it is not calibrated.
        """
        out = self.transform_words(tickets) if from_words else self.transform(tickets)
        return out.withColumn(CONFIDENCE, winner_confidence(self.algorithm))

    def transform(self, tickets: DataFrame) -> DataFrame:
        """Run the pipeline; columns the pipeline itself adds are replaced, not duplicated."""
        rows = tickets.drop(*INTERNAL_COLUMNS)
        if self._beside_pipeline:
            return self._score_classes(self.model.stages[0].transform(rows))
        return self.model.transform(rows)

    def transform_words(self, rows: DataFrame) -> DataFrame:
        """Run every stage after the cleaner on rows that already hold tokens in ``_words``."""
        rows = rows.drop(*[c for c in INTERNAL_COLUMNS if c != WORDS])
        if self._beside_pipeline:
            return self._score_classes(rows)
        return PipelineModel(stages=self.model.stages[1:]).transform(rows)

    @property
    def _beside_pipeline(self) -> bool:
        return self.weights is not None or self.trees is not None

    def _score_classes(self, rows: DataFrame) -> DataFrame:
        """Score all classes in one pass over each row's sparse features.

        The weights or trees are shared with the tasks as a broadcast variable, and an
        Arrow-batched function computes all margins or probabilities from each row's stored
        entries. The largest one wins, ties to the lower class.
        """
        feats = PipelineModel(stages=self.model.stages[1:3]).transform(rows)
        if self._score_function is None:
            # Kept, so that all batches of a stream share one broadcast.
            make, learned = (margin_function, self.weights) if self.trees is None else (share_function, self.trees)
            self._score_function = make(feats.sparkSession, learned)
        entries = vector_entries(FEATURES, "i", "v")
        out = feats.withColumn(RAW, self._score_function(entries["i"], entries["v"]))
        if self.trees is not None:
            out = out.withColumn(PROBABILITY, array_to_vector(RAW))
        best = F.array_position(F.col(RAW), F.array_max(F.col(RAW))) - 1
        labels = F.array(*[F.lit(x) for x in self.labels])
        return out.withColumn(PREDICTION, best.cast("double")).withColumn(
            PREDICTED, F.element_at(labels, best.cast("int") + 1)
        )


def margin_function(spark, weights: np.ndarray):
    """An Arrow UDF ``(indices, values) -> margins`` for the weights of a one-vs-rest router."""
    shared = spark.sparkContext.broadcast((weights[:-1], weights[-1]))

    @F.arrow_udf("array<double>")
    def margins(indices: pa.Array, values: pa.Array) -> pa.Array:
        w, b = shared.value
        lengths = np.asarray(indices.value_lengths()).astype(np.int64)
        out = SparseRows.of(lengths, indices.flatten().to_numpy(), values.flatten().to_numpy()).times(w) + b
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * len(b), out.ravel())

    return margins


def share_function(spark, trees: Trees):
    """An Arrow UDF ``(indices, values) -> class probabilities`` for the trees of a router."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("array<double>")
    def shares(indices: pa.Array, values: pa.Array) -> pa.Array:
        lengths = np.asarray(indices.value_lengths()).astype(np.int64)
        out = shared.value.probabilities(lengths, indices.flatten().to_numpy(), values.flatten().to_numpy())
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    return shares


def winner_confidence(algorithm: str) -> Column:
    if algorithm == "one-vs-rest":
        margins = F.col(RAW)
        logistic = F.transform(margins, lambda m: 1.0 / (1.0 + F.exp(-m)))
        total = F.aggregate(logistic, F.lit(0.0), lambda acc, x: acc + x)
        return F.element_at(logistic, F.col(PREDICTION).cast("int") + 1) / total
    return element(PROBABILITY, F.col(PREDICTION))


# One-vs-rest weights (classes x buckets) are shared with every task. More than this many
# (about 800 MB) are refused before a fit; other learners have no such limit.
MAX_SHARED_WEIGHTS = 100_000_000

# Iterative learners run one Spark job per pass, so tiny partitions only add task overhead.
ROWS_PER_FIT_PARTITION = 100_000


def fit_partitions(rows: int) -> int:
    """How many partitions to fit on: small inputs get up to 8, large ones grow with their rows."""
    return max(1, min(8, rows // 1000), math.ceil(rows / ROWS_PER_FIT_PARTITION))


def placed_for_fitting(training: DataFrame, rows: int) -> DataFrame:
    """Place and order training rows by their content alone.

    Random forests draw their samples by partition and position. With places that depend on
    the rows only, a fit gives the same model on any cluster and for any file layout. Equal
    rows are numbered, so that many of them (such as empty texts) spread over all partitions.
    """
    equal = training.groupBy("assignee", WORDS).agg(F.count(F.lit(1)).alias("_n"))
    rows_again = equal.select("assignee", WORDS, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    placed = rows_again.select("assignee", WORDS, F.xxhash64("assignee", WORDS, "_copy").alias("_place"))
    return placed.repartition(fit_partitions(rows), "_place").sortWithinPartitions("_place").drop("_place")


class PreparedTraining:
    """Training rows turned into features once, for any number of fits of different learners.

    ``order`` gives the class numbering; every class in it must occur in ``training``. The
    features stay cached until :meth:`release`.
    """

    def __init__(self, training: DataFrame, order: list[tuple[str, int]], num_features: int = NUM_BUCKETS):
        self.order = order
        self.num_features = num_features
        labels = [label for label, _ in order]
        self.stages = [
            StringIndexerModel.from_labels(labels, inputCol="assignee", outputCol=LABEL, handleInvalid="error"),
            HashingTF(numFeatures=num_features, inputCol=WORDS, outputCol=TF),
        ]
        placed = placed_for_fitting(training, sum(n for _, n in order))
        counted = PipelineModel(stages=self.stages).transform(placed).select(LABEL, TF)
        counted.persist(StorageLevel.MEMORY_AND_DISK)
        self.idf = IDF(minDocFreq=0, inputCol=TF, outputCol=FEATURES).fit(counted)
        self.rows = self.idf.transform(counted).select(LABEL, FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
        self.rows.count()
        counted.unpersist()
        self._binned: dict[int, BinnedRows] = {}
        self._lock = Lock()

    def binned(self, max_bins: int) -> BinnedRows:
        """The rows as trees need them, made once for all fits."""
        with self._lock:
            if max_bins not in self._binned:
                self._binned[max_bins] = BinnedRows(self.rows, LABEL, FEATURES, len(self.order), self.num_features, max_bins)
            return self._binned[max_bins]

    def fit(self, algorithm: str, stopwords: list[str], settings: LearnerSettings) -> Router:
        if algorithm == "one-vs-rest":
            classes = len(self.order)
            if classes * self.num_features > MAX_SHARED_WEIGHTS:
                raise ValueError(f"one-vs-rest takes at most {MAX_SHARED_WEIGHTS} weights; use fewer buckets")
            weights = fit_one_vs_rest(self.rows, LABEL, FEATURES, classes, self.num_features, settings.max_iter, settings.tol)
            router = assembled_router(algorithm, self.stages[1], self.idf, None, self.order, stopwords)
            router.weights = weights
            return router
        if algorithm in ("decision-tree", "random-forest"):
            forest = algorithm == "random-forest"
            router = assembled_router(algorithm, self.stages[1], self.idf, None, self.order, stopwords)
            router.trees = fit_trees(
                self.binned(settings.max_bins), settings.num_trees if forest else 1, settings.max_depth, settings.seed if forest else None
            )
            return router
        model = make_learner(algorithm, settings).fit(self.rows)
        return assembled_router(algorithm, self.stages[1], self.idf, model, self.order, stopwords)

    def release(self) -> None:
        self.rows.unpersist()
        for binned in self._binned.values():
            binned.release()


def assembled_router(algorithm: str, tf, weighting, model, order: list[tuple[str, int]], stopwords: list[str]) -> Router:
    """Put the fitted stages behind the cleaner: hashing, IDF weighting, learner, label decoding."""
    labels = [label for label, _ in order]
    decoder = IndexToString(inputCol=PREDICTION, outputCol=PREDICTED, labels=labels)
    learned = [] if model is None else [model]
    serving = PipelineModel(stages=[cleaning_stage(stopwords), tf, weighting, *learned, decoder])
    return Router(serving, algorithm, labels, stopwords, tf.getNumFeatures(), None, [n for _, n in order])


def fit_router(
    training: DataFrame,
    algorithm: str = "naive-bayes",
    stopwords: list[str] | None = None,
    settings: LearnerSettings | None = None,
    label_order: list[tuple[str, int]] | None = None,
) -> Router:
    """Fit a router on training rows holding ``assignee`` and feature tokens ``_words``.

    The label order (class numbering) is fitted on the same rows unless given; every
    class in it must occur in ``training``, which holds when it was fitted there.
    """
    check_algorithm(algorithm)
    s = settings or LearnerSettings()
    order = label_order if label_order is not None else fit_label_order(training)
    prepared = PreparedTraining(training, order, s.num_features)
    try:
        return prepared.fit(algorithm, list(stopwords or []), s)
    finally:
        prepared.release()
