"""Streaming jobs over the intake topic: decode, validate, route, publish, swap models.

Each job reads the ``ticket_message`` table of a tables folder as a file stream, runs
its query with an ``availableNow`` trigger and a checkpoint in a fresh folder under the
shared folder, and returns what its sink holds, read back as a batch frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.operators.router import Router
from deskroute.operators.store import ModelStore
from deskroute.plans.models import fit_from_tables
from deskroute.schemas import TICKET_COLUMNS
from deskroute.session import run_dir
from deskroute.sources.messages import classify_messages
from deskroute.sources.tables import read_table
from deskroute.streaming.results import BatchResults
from deskroute.streaming.source import read_messages
from deskroute.streaming.swap import (
    FixedRouter,
    PassThrough,
    SwappingRouter,
    TicketDecoder,
    run_handler,
    versions_in_force,
)

MESSAGES = "ticket_message"

# Reference SQL (DuckDB) for validate_ticket_messages: one row per message id with its
# copies and status; a body is a ticket when it is valid JSON whose top level is an object.
MESSAGE_STATUS_SQL = """
SELECT message_id, kind, copies,
       CASE WHEN kind IS NULL OR kind <> 'NewTicket' THEN 'ignored_kind'
            WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
                 OR NOT regexp_matches(body, '^\\s*[{]') THEN 'bad_body'
            ELSE 'ticket' END AS status
FROM (SELECT message_id, first(kind) AS kind, first(body) AS body, count(*) AS copies
      FROM ticket_message GROUP BY message_id)
"""


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A stream reads folders or patterns. This one matches the table as a single file and as a folder of part files.
    return read_messages(spark, f"{tables_dir.rstrip('/')}/{MESSAGES}.parque[t]")


def ticket_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tickets decoded once per new-ticket message, via a checkpointed stream."""
    work = run_dir(spark, "ticket_stream")
    results = BatchResults(spark, f"{work}/results")
    run_handler(message_stream(spark, tables_dir), TicketDecoder(results), f"{work}/checkpoint")
    return results.read("tickets").drop("batch")


def validate_ticket_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """(message_id, kind, copies, status) per distinct message; bad bodies are quarantined."""
    messages = read_table(spark, tables_dir, MESSAGES)
    classified = classify_messages(messages)
    target = quarantine or f"{run_dir(spark, 'quarantine')}"
    classified.where(F.col("status") == "bad_body").select(
        "message_id", "kind", "body", "received_at"
    ).write.mode("errorifexists").parquet(target)
    return classified.select("message_id", "kind", "copies", "status")


def routed_ticket_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tickets, passed through with probability 0.0, published as outgoing messages."""
    work = run_dir(spark, "routed_sink")
    results = BatchResults(spark, f"{work}/results")
    run_handler(message_stream(spark, tables_dir), PassThrough(results), f"{work}/checkpoint")
    return results.read("outbox").drop("batch")


def run_routing(spark: SparkSession, tables_dir: str, router: Router) -> BatchResults:
    """Route the ticket stream with ``router``: tables ``routed``, ``outbox`` and ``quarantine``."""
    work = run_dir(spark, "route_stream")
    results = BatchResults(spark, f"{work}/results")
    run_handler(message_stream(spark, tables_dir), FixedRouter(results, router), f"{work}/checkpoint")
    return results


def routed_tickets(results: BatchResults) -> DataFrame:
    return results.read("routed").select("message_id", *TICKET_COLUMNS, "probability")


def route_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the ticket stream with one naive Bayes router; returns the routed tickets."""
    return routed_tickets(run_routing(spark, tables_dir, fit_from_tables(spark, tables_dir).router))


def publish_routed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that the routing service sends, one for each ticket on the intake topic.

    ``assignee`` and ``probability`` repeat the predicted office and its probability in ``body``.
    """
    sent = run_routing(spark, tables_dir, fit_from_tables(spark, tables_dir).router).read("outbox")
    return sent.select(
        "message_id",
        "kind",
        "body",
        F.get_json_object("body", "$.ticket.assignee").alias("assignee"),
        F.get_json_object("body", "$.probability").cast("double").alias("probability"),
    )


def reporter_intake_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tickets each reporter files, and which offices they are routed to.

    Tickets are counted by reporter and office first, so a reporter with very many tickets
    leaves one row for each office before anything else is grouped.
    """
    routed = route_stream(spark, tables_dir)
    counts = routed.groupBy("reporter", "assignee").agg(F.count(F.lit(1)).alias("tickets"))
    total = routed.count()
    offices = routed.groupBy("assignee").agg((F.count(F.lit(1)) / F.lit(total)).alias("overall_office_share"))
    filed = F.sum("tickets").over(Window.partitionBy("reporter"))
    return counts.withColumn("reporter_tickets", filed).join(offices, "assignee").select(
        "reporter",
        "assignee",
        "tickets",
        "reporter_tickets",
        (F.col("reporter_tickets") / F.lit(total)).alias("reporter_share"),
        (F.col("tickets") / F.col("reporter_tickets")).alias("office_share"),
        "overall_office_share",
    )


def routing_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each office's share of the tickets created in a month, next to its share of the training rows.

    Every office of the training corpus appears in every month. Tickets without a creation
    time form a month of their own, null.
    """
    router = fit_from_tables(spark, tables_dir).router
    routed = routed_tickets(run_routing(spark, tables_dir, router))
    month = F.trunc(F.to_utc_timestamp("created_at", F.current_timezone()), "month").alias("month")
    counts = routed.groupBy(month, "assignee").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("month").agg(
        F.sum("n").alias("month_tickets"),
        F.map_from_entries(F.collect_list(F.struct("assignee", "n"))).alias("by_office"),
    )
    training_rows = sum(router.label_rows)
    shares = F.array(
        *[
            F.struct(F.lit(label).alias("assignee"), F.lit(n / training_rows).alias("train_share"))
            for label, n in zip(router.labels, router.label_rows)
        ]
    )
    rows = months.select("month", "month_tickets", "by_office", F.inline(shares))
    routed_to = F.coalesce(F.try_element_at("by_office", F.col("assignee")), F.lit(0)).alias("routed")
    return rows.select("month", "assignee", "month_tickets", routed_to, "train_share").select(
        "month",
        "assignee",
        "month_tickets",
        "routed",
        (F.col("routed") / F.col("month_tickets")).alias("routed_share"),
        "train_share",
    )


def model_version_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(message_id, received_at, model_version, algorithm) in force at each ticket's arrival."""
    tickets = ticket_stream_source(spark, tables_dir)
    releases = read_table(spark, tables_dir, "model_release")
    return versions_in_force(tickets.select("message_id", "received_at"), releases)


def tickets_per_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets routed per model version and their arrival window (null: no model yet)."""
    return model_version_asof(spark, tables_dir).groupBy("model_version", "algorithm").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def run_model_swap(spark: SparkSession, tables_dir: str, store: ModelStore) -> BatchResults:
    """Route the ticket stream with the versions of ``store``: tables as in :func:`run_routing`, and ``releases``."""
    work = run_dir(spark, "route_model_swap")
    results = BatchResults(spark, f"{work}/results")
    run_handler(message_stream(spark, tables_dir), SwappingRouter(results, store), f"{work}/checkpoint")
    return results


def route_with_model_swap(spark: SparkSession, tables_dir: str, store: ModelStore) -> DataFrame:
    """Route the ticket stream, each ticket with the version of ``store`` in force at arrival."""
    routed = run_model_swap(spark, tables_dir, store).read("routed")
    return routed.select("message_id", "model_version", "assignee", "probability")


def batch_versions(spark: SparkSession, tables_dir: str, store: ModelStore) -> DataFrame:
    """Which published versions each micro-batch had on record, and how many tickets used each.

    Tickets that came before any publication are counted under a null version.
    """
    results = run_model_swap(spark, tables_dir, store)
    used = results.read("routed").groupBy("batch", "model_version").agg(F.count(F.lit(1)).alias("n"))
    recorded = results.read("releases").where(F.col("published_at").isNotNull())
    known = recorded.select("batch", F.col("version").alias("model_version"), "published_at", F.lit(0).alias("n"))
    return (
        known.unionByName(used.withColumn("published_at", F.lit(None).cast("timestamp")))
        .groupBy(F.col("batch").alias("batch_id"), "model_version")
        .agg(F.max("published_at").alias("published_at"), F.sum("n").alias("tickets"))
    )
