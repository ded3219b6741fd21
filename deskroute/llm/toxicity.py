"""Toxicity scores from a sparse logistic regression, learned online with FTRL-proximal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.rolling import mix, prefix_sums, substring_hashes

#: Hash buckets of features; the last one is the intercept.
BUCKETS = 1 << 22
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_features(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words, word pairs and pairs with one word skipped."""
    words = (text or "").lower().encode().translate(_WORD_BYTES)
    letters = np.frombuffer(b" " + words + b" ", dtype=np.uint8) != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    one = substring_hashes(prefix_sums(words), edges[::2], edges[1::2])
    pairs = mix(one[:-1] * np.uint64(3) + one[1:])
    skips = mix(one[:-2] * np.uint64(5) + one[2:])
    return np.unique(np.concatenate((one, pairs, skips)) % np.uint64(BUCKETS - 1)).astype(np.int64)


class FtrlProximal:
    """Logistic regression over binary features, one text at a time.

    Each weight has its own learning rate, which falls with the gradients it has seen, and
    stays exactly zero until the evidence for it exceeds the L1 penalty.
    """

    def __init__(self, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, l1 = self.z[at], np.full(len(at), self.l1)
        l1[at == BUCKETS - 1] = 0  # the intercept isn't held back
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.append(at, BUCKETS - 1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


@dataclass
class ToxicityModel:
    """The weights that aren't zero, by ascending bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        total = self.intercept
        if len(self.buckets):
            features = text_features(text)
            at = np.minimum(np.searchsorted(self.buckets, features), len(self.buckets) - 1)
            total += float(self.weights[at][self.buckets[at] == features].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_toxicity_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_texts: int = 15_000,
    passes: int = 5,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Learn from about ``sample_texts`` whole labelled texts, or from all if there are fewer.

    The sample is chosen and ordered by a hash of the row's id, so a refit gives the same
    model. As the learner sees one text after the other, one task reads the whole sample,
    whose size the parameter bounds. Features of a single text are left out. Rows with a
    null label are left out and null texts are empty; without any labelled row every text
    scores 0.5.
    """
    order = F.xxhash64(F.lit("toxicity"), id_column)
    rows = labelled.select(
        order.alias("place"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")
    ).where("label in (0, 1)")
    share = min(1.0, sample_texts / max(1, rows.count()))
    sample = rows.where(F.pmod("place", F.lit(1_000_000)) < share * 1_000_000)

    def fit(batches):
        seen, texts, labels = np.zeros(BUCKETS, dtype=np.uint16), [], []
        for batch in batches:
            for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                features = text_features(text)
                seen[features] += seen[features] < 2
                texts.append(features.astype(np.int32))
                labels.append(label)
        texts = [features[seen[features] > 1] for features in texts]
        learner = FtrlProximal(alpha, beta, l1, l2)
        for _ in range(passes):
            for features, label in zip(texts, labels):
                learner.learn(features, label)
        at = np.flatnonzero(learner.z)
        w = learner.weights(at)
        yield pa.RecordBatch.from_arrays([pa.array(at[w != 0]), pa.array(w[w != 0])], names=["bucket", "weight"])

    fitted = sample.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "bucket long, weight double").toPandas()
    is_intercept = fitted["bucket"] == BUCKETS - 1
    return ToxicityModel(
        fitted["bucket"][~is_intercept].to_numpy(np.int64),
        fitted["weight"][~is_intercept].to_numpy(np.float64),
        float(fitted["weight"][is_intercept].sum()),
    )


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column from 0 to 1, higher for likelier toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
