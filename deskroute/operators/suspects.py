"""Closed tickets whose recorded office is probably wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.vectors import as_array
from deskroute.operators.counts import FOLD
from deskroute.operators.crossval import PreparedFolds
from deskroute.operators.router import RAW, WORDS, LearnerSettings
from deskroute.session import ensure_checkpoint_dir

#: Doubts are counted in steps of this size to find where the strongest ones begin.
DOUBT_STEP = 0.01


def _office(name):
    """An office's name without differences of case or outer white space."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def label_doubts(folds: PreparedFolds, setting: LearnerSettings | None = None) -> DataFrame:
    """(id, assignee, suggested_assignee, doubt), one row for each ticket of ``folds``.

    Every ticket is judged by a naive Bayes model trained on the folds without it and its
    copies. ``doubt`` says how much better the best other office explains the text than the
    recorded one: the difference of their log-probabilities over the root of the text's length,
    since long texts give large differences by mere chance. Spellings of one office aren't other
    offices.
    """
    parts = []
    for fold in range(folds.folds):
        rows = folds.rows.where(F.col(FOLD) == fold).dropDuplicates(["id"])
        router = folds.fit("naive-bayes", setting or LearnerSettings(), fold)
        labels = F.array(*map(F.lit, router.labels))
        scored = router.transform_words(rows).withColumn("_scores", F.arrays_zip(as_array(RAW).alias("score"), labels.alias("label")))
        others = F.filter("_scores", lambda s: _office(s["label"]) != _office(F.col("assignee")))
        own = F.filter("_scores", lambda s: s["label"] == F.col("assignee"))
        # An office that only these tickets have is unknown to the model: no better than its worst.
        recorded = F.coalesce(F.try_element_at(own, F.lit(1))["score"], F.array_min(F.col("_scores.score")))
        best = F.array_max(others)
        doubt = (best["score"] - recorded) / F.sqrt(F.size(WORDS) + F.lit(1.0))
        parts.append(scored.select("id", "assignee", best["label"].alias("suggested_assignee"), doubt.alias("doubt")))
    return reduce(DataFrame.unionByName, parts)


def suspect_labels(folds: PreparedFolds, share: float = 0.12) -> DataFrame:
    """(id, assignee, suggested_assignee): the tickets most in doubt, at most ``share`` of all.

    Only tickets that another office explains better are suspected. The limit lies between two
    steps of doubt, so that a rerun gives the same tickets.
    """
    ensure_checkpoint_dir(folds.rows.sparkSession)
    doubts = label_doubts(folds).persist()
    try:
        steps = doubts.groupBy(F.floor(F.col("doubt") / DOUBT_STEP).alias("step")).agg(F.count(F.lit(1)).alias("n"))
        counted = sorted(((r["step"], r["n"]) for r in steps.collect() if r["step"] is not None), reverse=True)
        left, least = share * sum(n for _, n in counted), float("inf")
        for step, n in counted:
            left -= n
            if left < 0 or step < 0:
                break
            least = step
        found = doubts.where(F.floor(F.col("doubt") / DOUBT_STEP) >= F.lit(least)).drop("doubt")
        return found.checkpoint()
    finally:
        doubts.unpersist()
