import json

from pyspark.sql import functions as F
from deskroute.plans import stream_jobs
from deskroute.plans.models import fit_from_tables
from deskroute.schemas import TICKET_COLUMNS
from deskroute.sources.tables import read_table


def test_stream_decodes_once_per_message(spark, small):
    messages = read_table(spark, small, "ticket_message")
    out = stream_jobs.ticket_stream_source(spark, small)
    assert out.count() == out.select("message_id").distinct().count()
    status = stream_jobs.validate_ticket_messages(spark, small)
    assert {r.message_id for r in out.collect()} == {
        r.message_id for r in status.where(F.col("status") == "ticket").collect()
    }
    copies = {r.message_id: r.copies for r in status.collect()}
    raw = messages.groupBy("message_id").count().collect()
    assert copies == {r.message_id: r["count"] for r in raw}


def test_routed_messages_round_trip(spark, small):
    sink = stream_jobs.routed_ticket_sink(spark, small).collect()
    source = {r.message_id: r for r in stream_jobs.ticket_stream_source(spark, small).collect()}
    assert {r.message_id for r in sink} == set(source)
    for r in sink:
        assert r.kind == "NewTicketWithProbability"
        body = json.loads(r.body)
        assert body["probability"] == 0.0
        assert set(body["ticket"]) == set(TICKET_COLUMNS)
        t = source[r.message_id]
        for c in ("id", "reporter", "assignee", "description", "title"):
            assert body["ticket"][c] == getattr(t, c)


def test_version_asof_never_decreases(spark, small):
    rows = sorted(stream_jobs.model_version_asof(spark, small).collect(), key=lambda r: r.received_at)
    releases = read_table(spark, small, "model_release").collect()
    published = sorted((r.published_at, r.version) for r in releases if r.published_at is not None)
    for r in rows:
        live = [v for p, v in published if p <= r.received_at]
        if not live:
            assert r.model_version is None
        else:
            best = max((p, v) for p, v in published if p <= r.received_at)
            assert r.model_version == best[1]
    total = sum(r.tickets for r in stream_jobs.tickets_per_model_version(spark, small).collect())
    assert total == len(rows)
