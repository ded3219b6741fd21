"""Near copies by MinHash against comparing all pairs."""

import random
import re
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from deskroute.llm import jobs
from deskroute.llm.components import _with_smallest_neighbour
from deskroute.llm.minhash import _posts, _similar, least_matches, near_copies


def plain_groups(texts, percent, words=5):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in texts)


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(8)
    vocabulary = [f"w{n}" for n in range(200)]
    texts = ["", None, " \n\t", "one", "One", "one two", "a b c d e", "A b c d e", "a b c d e f", "\x1f x"]
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice((8, 60, 300)))]
        for _ in range(draw.choice((1, 4, 25))):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 30 + ["long " * 200 + " ".join(vocabulary) * 20]
    draw.shuffle(texts)
    numbered = dict(enumerate(texts))
    docs = spark.createDataFrame(list(numbered.items()), "doc_id long, text string").withColumn("node", F.lit("x")).withColumn("id", F.lit(1))
    for percent in (80, 85):
        assert sorted(tuple(r) for r in near_copies(docs, percent=percent).collect()) == plain_groups(numbered, percent)


def test_rows_without_or_with_equal_ids(spark):
    text = "the same few words in every row here"
    rows = [(None, text), (5, text), (5, text), (None, "quite another text with its own words"), (None, None)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r.component_id for r in found))) == ["5", "5", "5", "None", "None"]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_threshold_hardly_misses_similar_pairs():
    assert 30 < least_matches(0.8) < least_matches(0.85) < 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_over_whole_tables(spark, data_dir, folder):
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{data_dir}/{folder}/documents.parquet'").fetchall())
    found = jobs.near_copies_of_documents(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_joins_of_growing_tables_bypass_the_driver(spark):
    links = spark.range(1, 50).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    sets = links.select("node", F.lit(1).alias("n"), F.array(F.lit(1)).alias("signature"), F.array("node").alias("shingles"))
    for joined in (_with_smallest_neighbour(links), _posts(sets, 1), _similar(links, sets, 1, 80)):
        joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
