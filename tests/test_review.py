"""Reports on routed tickets: their laws, and values recomputed from the routed rows."""

import datetime as dt
import json
from collections import Counter

import pytest

from deskroute.operators.routing import route
from deskroute.plans import inputs, review_jobs, stream_jobs


@pytest.fixture(scope="module")
def routed(spark, small):
    return stream_jobs.route_stream(spark, small).collect()


def test_sent_messages_repeat_the_routed_tickets(spark, small, routed):
    sent = {r.message_id: r for r in stream_jobs.publish_routed_tickets(spark, small).collect()}
    assert routed and len(sent) == len(routed)
    for row in routed:
        message = sent[row.message_id]
        body = json.loads(message.body)
        assert message.kind == "NewTicketWithProbability"
        assert body["ticket"]["assignee"] == message.assignee == row.assignee
        assert body["ticket"]["description"] == row.description
        assert body["probability"] == message.probability == row.probability


def test_intake_by_reporter_counts_every_ticket(spark, small, routed):
    rows = stream_jobs.reporter_intake_skew(spark, small).collect()
    assert {(r.reporter, r.assignee): r.tickets for r in rows} == Counter((r.reporter, r.assignee) for r in routed)
    filed, offices = Counter(r.reporter for r in routed), Counter(r.assignee for r in routed)
    for r in rows:
        assert r.reporter_tickets == filed[r.reporter]
        assert r.office_share == pytest.approx(r.tickets / filed[r.reporter])
        assert r.overall_office_share == pytest.approx(offices[r.assignee] / len(routed))


def test_monthly_shares_list_every_office(spark, small, routed):
    rows = stream_jobs.routing_drift_by_month(spark, small).collect()
    months = Counter(r.created_at and r.created_at.astimezone(dt.timezone.utc).date().replace(day=1) for r in routed)
    labels = {r.assignee for r in inputs.labeled(spark, small).collect() if r.assignee is not None}
    assert {(r.month, r.assignee) for r in rows} == {(m, a) for m in months for a in labels}
    for month, tickets in months.items():
        mine = [r for r in rows if r.month == month]
        assert sum(r.routed for r in mine) == tickets == mine[0].month_tickets
        assert sum(r.train_share for r in mine) == pytest.approx(1)


def test_stale_names_differ_from_the_most_frequent_name(spark, small):
    names = {}
    for r in inputs.labeled(spark, small).collect():
        if r.assignee and r.assignee_name:
            names.setdefault(r.assignee, Counter())[r.assignee_name] += 1
    current = {office: min(c, key=lambda name: (-c[name], name)) for office, c in names.items()}
    rows = {r.id: r for r in review_jobs.stale_assignee_names(spark, small).collect()}
    expected = {
        r.id: (r.assignee_name, current[r.assignee])
        for r in review_jobs.route_tickets(spark, small).collect()
        if r.assignee_name and r.assignee in current and r.assignee_name != current[r.assignee]
    }
    assert expected and {i: (r.assignee_name, r.current_name) for i, r in rows.items()} == expected


def test_no_ticket_moves_between_equal_models(spark, small):
    assert review_jobs.preview_model_change(spark, small).count() > 0
    future = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert review_jobs.preview_model_change(spark, small, future).count() == 0


def test_contributions_add_up_to_the_score_difference(spark, small):
    router = review_jobs.fit_from_tables(spark, small).router
    prior = dict(zip(router.labels, router.learner_model.pi.toArray()))
    rows = {}
    for r in review_jobs.explain_routed_tickets(spark, small, terms=1_000_000).collect():
        rows.setdefault(r.id, []).append(r)
    scored = router.transform(inputs.open_tickets(spark, small)).select("id", review_jobs.RAW).collect()
    assert len(rows) == len(scored)
    for ticket_id, raw in scored:
        second, first = sorted(raw.toArray())[-2:]
        mine = rows[ticket_id]
        total = sum(r.contribution for r in mine) + prior[mine[0].assignee] - prior[mine[0].runner_up]
        assert total == pytest.approx(first - second, abs=1e-6 * (len(mine) + 1))
        assert [r.contribution for r in sorted(mine, key=lambda r: r.rank)] == sorted((r.contribution for r in mine), reverse=True)


def test_backtest_trains_on_what_was_known_at_the_time(spark, small):
    day = lambda time: time.astimezone(dt.timezone.utc).date()
    quarter = lambda time: day(time).replace(month=(day(time).month - 1) // 3 * 3 + 1, day=1)
    labeled = [r for r in inputs.labeled(spark, small).collect() if r.assignee is not None and r.created_at]
    quarters = sorted({quarter(r.created_at) for r in labeled})
    known = {q: [r for r in labeled if r.closed_at and max(day(r.created_at), day(r.closed_at)) < q] for q in quarters}
    rows = {(r.trained_at, r.quarter): r for r in review_jobs.retraining_backtest(spark, small).collect()}
    assert rows and set(rows) == {(t, q) for t in quarters if known[t] for q in quarters if q >= t}
    for (start, scored), r in rows.items():
        assert r.training_rows == len(known[start])
        assert r.tickets == len({x.id for x in labeled if quarter(x.created_at) == scored})

    last = quarters[-1]
    schema = inputs.labeled(spark, small).schema
    training = review_jobs.training_rows(spark.createDataFrame(known[last], schema), inputs.stopwords(spark, small))
    router = review_jobs.fit_router(training, "naive-bayes", inputs.stopwords(spark, small))
    truth = {r.id: r.assignee for r in labeled if quarter(r.created_at) == last}
    routed = route(router, inputs.labeled(spark, small)).where("id is not null").collect()
    right = {r.id for r in routed if truth.get(r.id) == r.assignee}
    assert rows[last, last].accuracy == pytest.approx(len(right) / len(truth))
