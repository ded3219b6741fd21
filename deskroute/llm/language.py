"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier over character n-grams learns
to predict each bit; a text belongs to the language whose codeword fits the predicted bits
best, so a few wrong bits don't change the answer.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.slices import in_slices

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Tasks that count the n-grams of the training sample.
COUNT_TASKS = 16
#: ASCII letters stay, other ASCII bytes become spaces; bytes from 128 on stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all 2-byte and 3-byte runs of the lower-cased letters of a text."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    b = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    two = b[:-1] << 8 | b[1:]
    three = two[:-1] << 8 | b[2:]
    grams = np.concatenate((two | np.uint32(1 << 24), three))
    return (grams * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of -1 and 1, far apart from each other, as an (n, bits) array.

    Up to 5 languages use every way to split them in two. More use the best of 200 random
    codes with 10 bits for each doubling of ``n``, by the smallest distance of two words.
    """
    if n <= 5:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=max(n - 1, 0)) if -1 in rest]
        return np.array(splits, dtype=np.float32).reshape(-1, n).T
    bits, draw, best, most = 10 * (n - 1).bit_length(), random.Random(seed), None, -1
    for _ in range(200):
        code = np.array([[draw.choice((-1, 1)) for _ in range(bits)] for _ in range(n)], dtype=np.float32)
        overlap = code @ code.T - np.diag(np.full(n, np.inf))
        distance = int(bits - overlap.max()) // 2
        if distance > most and (np.abs(code.sum(axis=0)) < n).all():
            best, most = code, distance
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit the n-gram weights and the bit's say in decoding."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    say: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up was nearly as close."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = np.bincount(ngram_buckets(text), minlength=BUCKETS).astype(np.float32)
        # The mean keeps long texts on the scale of short ones; the root lets evidence add up.
        margins = self.weights @ counts / np.sqrt(counts.sum())
        losses = (self.say * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        score = float(1 / odds.sum())
        return self.languages[int(losses.argmin())], score, score < 0.6


def _count_by_language(batches):
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(in_slices(batch.column(0)), in_slices(batch.column(1))):
            if has_letter(text):
                grams = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                counts[language] = counts.get(language, 0) + grams
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())],
        names=["language", "counts"],
    )


def fit_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 5000,
) -> LanguageModel:
    """Fit the bit classifiers on about ``texts_per_language`` whole texts of each language.

    The sample is chosen by a hash of the row's id, so it is the same on every run and doesn't
    depend on how rows are laid out. Rows with a null text or label teach nothing; with no
    usable row the model answers ``und`` for every text.
    """
    rows = labelled.select(
        F.col(label_column).cast("string").alias("language"), F.col(text_column).alias("text"), F.col(id_column).alias("id")
    )
    rows = rows.where("language is not null and text is not null")
    sizes = {r.language: r.n for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    counts: dict[str, np.ndarray] = {}
    counted = sample.select("language", "text").repartition(COUNT_TASKS).mapInArrow(_count_by_language, "language string, counts binary")
    for row in counted.toLocalIterator():
        counts[row.language] = counts.get(row.language, 0) + np.frombuffer(row.counts, dtype="<i8")
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, BUCKETS)), np.zeros(0))
    # Each language weighs the same, however many texts it has.
    shares = np.array([(counts[k] + 0.5) / (counts[k].sum() + 0.5 * BUCKETS) for k in languages])
    code = codewords(len(languages))
    weights, say = [], []
    for bit in code.T:
        one, other = shares[bit > 0].mean(axis=0), shares[bit < 0].mean(axis=0)
        odds = np.log(one / other)
        weights.append(odds)
        say.append(((one - other) * odds).sum())  # how well n-grams tell this bit's two sides apart
    say = np.array(say)
    weights = np.array(weights, dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel(languages, code, weights, say / max(say.mean(), 1e-9) if len(say) else say)


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct of ``language``, ``score`` and ``ambiguous`` for a text column.

    ``und`` with score 0 if the text is null or has no letter.
    """

    @F.arrow_udf("language string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores, ambiguous = zip(*map(model.predict, in_slices(texts))) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(ambiguous, pa.bool_())],
            names=["language", "score", "ambiguous"],
        )

    # Spark would run a deterministic function again for each filter on its result.
    return predict.asNondeterministic()(text)
