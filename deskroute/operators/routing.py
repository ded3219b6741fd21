"""Assign tickets to offices with a router, over any batch or streaming frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.vectors import as_array
from deskroute.operators.router import CONFIDENCE, PREDICTED, PREDICTION, PROBABILITY, Router
from deskroute.schemas import TICKET_COLUMNS


def route(router: Router, tickets: DataFrame, model_version: int | None = None,
          keep: list[str] | None = None) -> DataFrame:
    """Replace each ticket's assignee with the predicted office and attach its probability.

    There is no threshold: every ticket is routed. ``assignee_name`` is passed through
    unchanged, even when it now names another office. ``keep`` lists extra columns to
    carry in front of the ticket columns (for example a message id).
    """
    version = router.version if model_version is None else model_version
    scored = router.score(tickets)
    cols = [F.col(c) for c in (keep or [])]
    for c in TICKET_COLUMNS:
        cols.append(F.col(PREDICTED).alias("assignee") if c == "assignee" else F.col(c))
    cols.append(F.col(CONFIDENCE).alias("probability"))
    cols.append(F.lit(version).cast("bigint").alias("model_version"))
    return scored.select(*cols)


def route_without_model(tickets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tickets passed through unchanged with probability 0.0 and no model version."""
    cols = [F.col(c) for c in (keep or [])] + [F.col(c) for c in TICKET_COLUMNS]
    return tickets.select(
        *cols,
        F.lit(0.0).alias("probability"),
        F.lit(None).cast("bigint").alias("model_version"),
    )


def class_probabilities(router: Router, tickets: DataFrame, key: str = "id") -> DataFrame:
    """(key, assignee, label_index, probability) for every ticket and class."""
    labels = F.array(*[F.lit(x) for x in router.labels])
    scored = router.transform(tickets)
    return scored.select(
        key, F.posexplode(as_array(PROBABILITY)).alias("k", "probability")
    ).select(
        key,
        F.element_at(labels, F.col("k") + 1).alias("assignee"),
        F.col("k").cast("double").alias("label_index"),
        "probability",
    )


def top_two(router: Router, tickets: DataFrame, key: str = "id") -> DataFrame:
    """(key, assignee, probability, second_assignee, second_probability) per ticket.

    Classes are ordered by probability, ties to the lower class number, by sorting the
    K (probability, class) pairs inside each row.
    """
    labels = F.array(*[F.lit(x) for x in router.labels])
    scored = router.transform(tickets)
    ranked = F.array_sort(
        F.transform(as_array(PROBABILITY), lambda p, i: F.struct((-p).alias("neg"), i.alias("k"), p.alias("p")))
    )
    out = scored.select(key, ranked.alias("_r"))
    first, second = F.element_at("_r", 1), F.element_at("_r", 2)
    return out.select(
        key,
        F.element_at(labels, first["k"] + 1).alias("assignee"),
        first["p"].alias("probability"),
        F.element_at(labels, second["k"] + 1).alias("second_assignee"),
        second["p"].alias("second_probability"),
    )


def predictions(router: Router, rows: DataFrame, keep: list[str], from_words: bool = False) -> DataFrame:
    """``keep`` columns plus predicted assignee, class number and confidence.

    With ``from_words`` the rows already carry their feature tokens in ``_words``.
    """
    scored = router.score(rows, from_words=from_words)
    return scored.select(
        *keep,
        F.col(PREDICTED).alias("predicted"),
        F.col(PREDICTION).alias("prediction"),
        F.col(CONFIDENCE).alias("probability"),
    )
