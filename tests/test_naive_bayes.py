import math

import pytest
from pyspark.sql import functions as F

from deskroute.functions.text import clean_tokens
from deskroute.operators.features import naive_bayes_parameters
from deskroute.operators.router import fit_router
from deskroute.operators.routing import class_probabilities, route, top_two
from deskroute.plans import naive_bayes_jobs, routing_jobs

# A made-up six-ticket corpus: description -> office.
CORPUS = [
    ("jalan rusak lubang", "roads"),
    ("jalan macet", "roads"),
    ("lampu jalan mati", "roads"),
    ("pungli sekolah", "education"),
    ("guru sekolah absen", "education"),
    ("sampah menumpuk", "sanitation"),
]
EXPECTED = [
    ("pungli sekolah", "education", 0.762116),
    ("jalan rusak", "roads", 0.793323),
    ("sampah", "sanitation", 0.441574),
    ("zzz", "roads", 0.444268),
    ("", "roads", 0.444268),
]


@pytest.fixture(scope="module")
def tiny_router(spark):
    rows = spark.createDataFrame(CORPUS, "description string, assignee string")
    training = rows.select("assignee", clean_tokens("description", []).alias("_words"))
    return fit_router(training, "naive-bayes", [])


def test_golden_routing(spark, tiny_router):
    assert tiny_router.labels == ["roads", "education", "sanitation"]
    tickets = spark.createDataFrame(
        [(i, text) for i, (text, _, _) in enumerate(EXPECTED)], "id long, description string"
    )
    from deskroute.schemas import TICKET_COLUMNS

    full = tickets.select(*[F.col(c) if c in ("id", "description") else F.lit(None).alias(c) for c in TICKET_COLUMNS])
    got = {r.id: (r.assignee, r.probability) for r in route(tiny_router, full, 1).collect()}
    for i, (_, office, p) in enumerate(EXPECTED):
        assert got[i][0] == office
        assert abs(got[i][1] - p) < 1e-6


def test_parameters_closed_form(spark, tiny_router):
    """log prior ln((n_k+1)/(N+K)); log likelihood ln((S_kj+1)/(T_k+V)) over TF-IDF sums."""
    from plain_rules import bucket

    n = len(CORPUS)
    df = {}
    for text, _ in CORPUS:
        for b in {bucket(w) for w in text.split(" ")}:
            df[b] = df.get(b, 0) + 1
    idf = lambda b: math.log((n + 1) / (df.get(b, 0) + 1))
    sums = {}
    for text, label in CORPUS:
        for w in text.split(" "):
            key = (label, bucket(w))
            sums[key] = sums.get(key, 0.0) + idf(bucket(w))
    labels = ["roads", "education", "sanitation"]
    counts = {l: sum(1 for _, x in CORPUS if x == l) for l in labels}
    params = naive_bayes_parameters(spark, tiny_router)
    assert params.count() == 3 * 10_000
    sample = params.where(F.col("bucket").isin(list(df) + [0, 1, 9999])).collect()
    for r in sample:
        t = sum(v for (l, _), v in sums.items() if l == r.assignee)
        assert abs(r.log_prior - math.log((counts[r.assignee] + 1) / (n + 3))) < 1e-9
        s = sums.get((r.assignee, r.bucket), 0.0)
        assert abs(r.log_likelihood - math.log((s + 1) / (t + 10_000))) < 1e-9


def test_probabilities_sum_to_one_and_top_two(spark, small):
    fitted_probs = naive_bayes_jobs.class_probabilities(spark, small)
    sums = fitted_probs.groupBy("id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    queue = routing_jobs.low_confidence_review_queue(spark, small, threshold=1.01).collect()
    for r in queue:
        assert r.probability >= r.second_probability


def test_route_tickets_laws(spark, small):
    from deskroute.sources.tables import read_table

    tickets = read_table(spark, small, "open_ticket")
    routed = routing_jobs.route_tickets(spark, small)
    assert routed.count() == tickets.count()
    k = routing_jobs.fit_from_tables(spark, small).router.labels
    for r in routed.collect():
        assert r.assignee in k
        assert 1.0 / len(k) - 1e-12 <= r.probability <= 1.0
        assert r.model_version == 1
    backfill = {r.id: r for r in routing_jobs.route_unassigned_backfill(spark, small).collect()}
    by_id = {r.id: r for r in routed.collect()}
    for i, r in backfill.items():
        assert r.assignee == by_id[i].assignee
        assert abs(r.probability - by_id[i].probability) < 1e-12


def test_route_without_model_passes_through(spark, small):
    from deskroute.sources.tables import read_table

    out = routing_jobs.route_without_model(spark, small)
    src = {r.id: r for r in read_table(spark, small, "open_ticket").collect()}
    for r in out.collect():
        assert r.probability == 0.0 and r.model_version is None
        assert r.assignee == src[r.id].assignee


def test_holdout_slice_rows(spark, small):
    from deskroute.sources.tables import read_table

    held = {r.id for r in read_table(spark, small, "labeled_ticket").collect() if r.id % 3 == 0}
    out = routing_jobs.route_holdout_slice(spark, small).collect()
    assert {r.id for r in out} == held and len(out) == len(held)
