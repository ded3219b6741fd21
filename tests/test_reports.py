import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from deskroute.plans import builds, corpus_jobs, naive_bayes_jobs, routing_jobs, text_jobs
from deskroute.sources.tables import read_table

from plain_rules import clean, normalize


def _stops(spark, folder):
    return [r.word for r in read_table(spark, folder, "stopword").collect() if r.word is not None]


def test_conflicting_labels_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    stops = _stops(spark, folder)
    by_text = defaultdict(Counter)
    for r in read_table(spark, folder, "labeled_ticket").collect():
        if r.assignee is not None:
            c = clean(r.description, stops)
            if c:
                by_text[c][r.assignee] += 1
    expected = {
        t: (sum(c.values()), sorted(c), max(c.values()) / sum(c.values()))
        for t, c in by_text.items() if len(c) >= 2
    }
    got = {r.cleaned: (r.n_rows, r.assignees, r.top_share) for r in corpus_jobs.conflicting_labels(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for t, (n, names, share) in expected.items():
        assert got[t][0] == n and got[t][1] == names and abs(got[t][2] - share) < 1e-12


def test_stopword_audit_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    entries = Counter(r.word for r in read_table(spark, folder, "stopword").collect() if r.word is not None)
    texts = [normalize(r.description).split(" ") for r in read_table(spark, folder, "labeled_ticket").collect()]
    got = {r.word: r for r in text_jobs.stopword_list_audit(spark, folder).collect()}
    assert got.keys() == entries.keys()
    for w, copies in entries.items():
        r = got[w]
        can = w.isascii() and w.isalpha() and w.islower()
        assert (r.copies, r.can_match) == (copies, can)
        assert r.tokens_removed == (sum(t.count(w) for t in texts) if can else 0)
        assert r.rows_with == (sum(1 for t in texts if w in t) if can else 0)


def test_holdout_reports_laws(spark, small):
    rows = routing_jobs.route_holdout_slice(spark, small).where(F.col("true_assignee").isNotNull()).collect()
    acc = sum(r.assignee == r.true_assignee for r in rows) / len(rows)
    bins = routing_jobs.probability_calibration(spark, small).collect()
    assert sum(b.tickets for b in bins) == len(rows)
    assert abs(sum(b.tickets * b.accuracy for b in bins) / len(rows) - acc) < 1e-12
    metrics = {r.metric: r.value for r in routing_jobs.holdout_evaluation(spark, small).collect()}
    assert metrics["pairs"] == len(rows)
    assert abs(metrics["accuracy"] - acc) < 1e-12 and abs(metrics["accuracy_percent"] - 100 * acc) < 1e-9


def test_quantiles_within_rank_tolerance(spark, small):
    routed = routing_jobs.route_tickets(spark, small).collect()
    groups = defaultdict(list)
    for r in routed:
        groups[r.assignee].append(r.probability)
    for r in routing_jobs.confidence_quantiles(spark, small).collect():
        values = sorted(groups[r.assignee])
        assert r.tickets == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * len(values) + 1e-9 for k in ranks)


def test_routing_mix_and_misrouted_laws(spark, small):
    mix = routing_jobs.routing_mix_vs_training(spark, small).collect()
    assert abs(sum(r.train_share for r in mix) - 1) < 1e-9
    assert abs(sum(r.routed_share for r in mix) - 1) < 1e-9
    for r in naive_bayes_jobs.misrouted_training_rows(spark, small).collect():
        assert r.predicted != r.assignee and r.true_probability <= r.probability


def test_tf_idf_is_tf_times_idf(spark, small):
    tf = {(r.id, r.bucket): r.tf for r in naive_bayes_jobs.hashed_tf(spark, small).collect()}
    idf = {r.bucket: r.idf for r in naive_bayes_jobs.idf_weights(spark, small).collect()}
    n = sum(1 for r in read_table(spark, small, "labeled_ticket").collect() if r.assignee is not None)
    got = {(r.id, r.bucket): r.weight for r in naive_bayes_jobs.tf_idf(spark, small).collect()}
    assert got.keys() == tf.keys()
    for key, w in got.items():
        assert abs(w - tf[key] * idf.get(key[1], math.log(n + 1))) < 1e-9


def test_grid_search_agrees_with_cross_validation(spark, small):
    grid = builds.smoothing_grid_search(spark, small).collect()
    assert sum(r.best for r in grid) == 1
    best = max(grid, key=lambda r: (r.avg_f_measure, -r.smoothing))
    assert best.best
    cv = builds.cross_validate(spark, small).collect()
    assert len(cv) == 3 and all(0 <= r.f_measure <= 1 for r in cv)
    at_one = [r.avg_f_measure for r in grid if r.smoothing == 1.0][0]
    assert abs(at_one - cv[0].avg_f_measure) < 1e-12
