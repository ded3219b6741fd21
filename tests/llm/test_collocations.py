"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from deskroute.llm import jobs, quotient_filter
from deskroute.llm.collocations import BREAK, PLACE_BITS, _FrequentIds, _places, collocations, word_id
from deskroute.llm.rolling import mix


def test_filters_return_every_count():
    draw = np.random.default_rng(2)
    for width in (1, 2, 5):
        grams = draw.integers(0, 2**64, (500, width), dtype=np.uint64)[draw.integers(0, 500, 4000)]
        permuted = quotient_filter.permute(grams)
        assert (quotient_filter.restore(permuted) == grams).all()
        halves = [quotient_filter.add_up(half, np.full(len(half), 200)) for half in np.array_split(permuted, 2)]
        filters = defaultdict(list)
        for half in halves:
            for prefix, data in quotient_filter.by_prefix(*half, 3):
                filters[prefix].append(data)
        found = {}
        for prefix, parts in filters.items():
            merged, counts = quotient_filter.merge(prefix, parts)
            found |= {tuple(g): c for g, c in zip(merged.tolist(), counts.tolist())}
        assert found == {g: 200 * n for g, n in Counter(map(tuple, grams.tolist())).items()}


def test_equal_first_columns_are_told_apart():
    permuted = np.array([[7, 1], [7, 2], [7, 1], [3, 3]], dtype=np.uint64)
    rows, counts = quotient_filter.add_up(permuted, np.ones(4, dtype=np.int64))
    assert dict(zip(map(tuple, rows.tolist()), counts.tolist())) == {(3, 3): 1, (7, 1): 2, (7, 2): 1}


def plain_collocations(rows, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        held = lambda p: any(len(q) > len(p) and n >= frequent[p] and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in frequent.items())
        scored = []
        for p, a in frequent.items():
            if not held(p):
                score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    draw = random.Random(4)
    words = "alpha Beta gamma delta É ß new york city hall . , \t ; \n \x1f 　".split(" ")
    rows = []
    for _ in range(400):
        line = " ".join(draw.choice(words) for _ in range(draw.randrange(60)))
        line += draw.choice(("", " new york city hall opens", " a a a a a a", ", to be or not to be"))
        rows.append((draw.choice(("en", "de", None, "und", "")), line))
    rows += [("en", None), ("en", ""), ("xx", "..!"), ("en", "hot hot"), ("en", "once " * 3000)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, n int")
    for least, top in ((20, 10), (5, 3000)):
        found = sorted(tuple(r) for r in collocations(table, least=least, top=top).collect())
        assert found == plain_collocations(rows, least, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_over_whole_tables(spark, data_dir, folder):
    rows = duckdb.sql(f"SELECT lang, text FROM '{data_dir}/{folder}/documents.parquet'").fetchall()
    found = jobs.document_collocations(spark, f"{data_dir}/{folder}").collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 100, 2000)


def test_new_words_are_looked_up_together():
    bitmap = np.zeros(1 << (PLACE_BITS - 3), dtype=np.uint8)
    frequent = word_id("en", b"often", 1)
    place = int(_places(mix(np.array([frequent], dtype=np.uint64)))[0])
    bitmap[place >> 3] |= 1 << (place & 7)
    ids = _FrequentIds("en", 1, bitmap)
    ids.meet({b"often", b"rare", BREAK})
    ids.meet(set())
    assert ids == {BREAK: 0, b"often": frequent, b"rare": 0}
