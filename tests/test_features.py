from collections import Counter

from pyspark.sql import functions as F

from deskroute.operators.corpus import fit_label_order, training_rows
from deskroute.operators.features import hashed_tf, token_buckets
from deskroute.plans import corpus_jobs, naive_bayes_jobs
from deskroute.sources.tables import read_table

from plain_rules import bucket, clean


def test_bucket_checks(spark):
    terms = ["", "a", "abcd", "jalan", "gahes", "jemebereh", "pungli", "sekolah", "café"]
    expected = [3372, 6467, 7100, 5778, 7910, 8333, 844, 240, 8061]
    df = token_buckets(spark.createDataFrame([(t,) for t in terms], "term string"))
    got = {r.term: r.bucket for r in df.collect()}
    assert [got[t] for t in terms] == expected
    assert [bucket(t) for t in terms] == expected


def test_hashed_tf_matches_brute_force(spark, small):
    stops = [r.word for r in read_table(spark, small, "stopword").collect() if r.word]
    tickets = read_table(spark, small, "open_ticket").collect()
    got = {(r.id, r.bucket): r.tf for r in naive_bayes_jobs.hashed_tf(spark, small).collect()}
    expected = {}
    for t in tickets:
        counts = Counter(bucket(w) for w in clean(t.description, stops).split(" "))
        for b, n in counts.items():
            expected[(t.id, b)] = float(n)
    assert got == expected


def test_label_order_ties_by_code_point(spark):
    rows = [("b",), ("a",), ("B",), ("a",), ("b",), ("",), ("Z",), ("Z",)]
    df = spark.createDataFrame(rows, "assignee string")
    assert fit_label_order(df) == [("Z", 2), ("a", 2), ("b", 2), ("", 1), ("B", 1)]


def test_idf_weights_match_definition(spark, small):
    import math

    stops = [r.word for r in read_table(spark, small, "stopword").collect() if r.word]
    labeled = [r for r in read_table(spark, small, "labeled_ticket").collect() if r.assignee is not None]
    df = Counter()
    for r in labeled:
        df.update({bucket(w) for w in clean(r.description, stops).split(" ")})
    n = len(labeled)
    got = {r.bucket: (r.df, r.idf) for r in naive_bayes_jobs.idf_weights(spark, small).collect()}
    assert set(got) == set(df)
    for b, d in df.items():
        assert got[b][0] == d
        assert abs(got[b][1] - math.log((n + 1) / (d + 1))) < 1e-9


def test_collisions_and_vocabulary(spark, small):
    coll = corpus_jobs.hash_bucket_collisions(spark, small).collect()
    for r in coll:
        assert r.n_terms == len(r.terms) >= 2
        assert r.terms == sorted(r.terms)
        assert len({bucket(t) for t in r.terms}) == 1
    stops = [r.word for r in read_table(spark, small, "stopword").collect() if r.word]
    labeled = [r for r in read_table(spark, small, "labeled_ticket").collect() if r.assignee is not None]
    exact = {}
    for r in labeled:
        exact.setdefault(r.assignee, set()).update(w for w in clean(r.description, stops).split(" ") if w)
    for r in corpus_jobs.vocabulary_size(spark, small).collect():
        true = len(exact.get(r.assignee, ()))
        assert abs(r.distinct_terms - true) <= 0.05 * true


def test_top_terms(spark, small):
    stops = [r.word for r in read_table(spark, small, "stopword").collect() if r.word]
    labeled = [r for r in read_table(spark, small, "labeled_ticket").collect() if r.assignee is not None]
    counts = {}
    for r in labeled:
        counts.setdefault(r.assignee, Counter()).update(w for w in clean(r.description, stops).split(" ") if w)
    got = {}
    for r in corpus_jobs.top_terms_per_assignee(spark, small).collect():
        got.setdefault(r.assignee, []).append((r.rank, r.term, r.n))
    for label, c in counts.items():
        expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert sorted(got.get(label, [])) == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]


def test_training_rows_drop_unlabelled(spark, data_dir):
    folder = f"{data_dir}/odd"
    labeled = read_table(spark, folder, "labeled_ticket")
    rows = training_rows(labeled, [])
    assert rows.count() == labeled.where(F.col("assignee").isNotNull()).count()


def test_corpus_audit_matches_brute_force(spark, small, data_dir):
    for folder in (small, f"{data_dir}/odd"):
        stops = [r.word for r in read_table(spark, folder, "stopword").collect() if r.word]
        rows = [tuple(r) for r in read_table(spark, folder, "labeled_ticket").select(
            "id", "reporter", "assignee", "assignee_name", "created_at", "closed_at", "status",
            "priority", "title", "description", "resolution").collect()]
        labelled = [r for r in rows if r[2] is not None]
        counts = Counter(r[2] for r in labelled)
        got = corpus_jobs.training_corpus_audit(spark, folder).first()
        assert got.rows_total == len(rows)
        assert got.rows_unlabelled == len(rows) - len(labelled)
        assert got.rows_empty_label == sum(1 for r in rows if r[2] == "")
        assert got.rows_null_description == sum(1 for r in rows if r[9] is None)
        assert got.rows_empty_after_clean == sum(1 for r in labelled if clean(r[9], stops) == "")
        assert got.repeated_rows == len(rows) - len(set(rows))
        assert got.distinct_ids == len({r[0] for r in rows})
        assert got.labels == len(counts)
        assert abs(got.majority_share - max(counts.values()) / len(labelled)) < 1e-12
