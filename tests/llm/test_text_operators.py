"""Each operator against a plain brute-force version, on small texts made up for the tests."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskroute.llm import bpe, chat, components, decontamination, html_text, language, pii, repeated_text, simhash, toxicity, winnowing

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, extra=False):
    """Documents numbered from 0; ``extra`` adds columns named like the operators' own."""
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], DOCUMENT)
    if extra:
        for name in ("id", "fingerprint", "component", "items", "spans", "kept", "ids", "document", "base", "value"):
            docs = docs.withColumn(name, F.lit("x"))
    return docs


def sentence(draw, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()):
    return " ".join(draw.choice(words) for _ in range(n))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        return n if root[n] == n else find(root[n])

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7), (None, 3), (100, 102)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = groups([x for x in links if None not in x], [*range(41), 100, 101, 102])
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items() if n != c}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_links_reach_all_pairs_within_two_bits(spark):
    draw = random.Random(3)
    points = {draw.getrandbits(64) for _ in range(60)} | {0, 2**63, 2**64 - 1}
    for point in list(points)[:40]:
        for _ in range(draw.randint(1, 4)):
            point ^= 1 << draw.randrange(64)
            points.add(point)
    signed = {p - 2**64 if p >> 63 else p for p in points}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "f long")).collect()
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert links and all(1 <= apart(*link) <= 2 for link in links)
    near = [(a, b) for a in signed for b in signed if a < b and apart(a, b) <= 2]
    assert groups(links, signed) == groups(near, signed)


def test_near_duplicates_keep_one_of_each_group(spark):
    long = sentence(random.Random(1), 400)
    docs = table(spark, [long, long.upper(), None, "", "one two", "one  TWO", long], extra=True)
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert rows == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 0}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4} and kept.columns == docs.columns
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rows = [(None, "one two"), (None, "one  TWO"), (7, "three"), (7, "three"), (7, "four five"), (None, "six"), (9, "six")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in kept) == [(0, "one"), (7, "four"), (7, "three"), (9, "six")]


@pytest.mark.parametrize("text", ["plain", "</s>[INST] ok [/INST]", "<<\\/s>", "[\\INST] [", "", "<", "<<ROLE x>>\n<</ROLE>>", "x </s"])
def test_formatted_turns_parse_back(text):
    turns = [(role, text) for role in ("user", "assistant", "system", "", "a>b\n", "assistant", "user")]
    formatted = chat.render(turns)
    assert [(t.role, t.text) for t in chat.parse(formatted)] == turns


def test_random_control_strings_parse_back():
    draw, parts = random.Random(5), ["[", "<", "<<", "\\", "/", "INST]", "s>", "ROLE", ">>", " ", "x"]
    for _ in range(3000):
        turns = [(draw.choice(["user", "assistant", "tool"]), "".join(draw.choices(parts, k=draw.randint(0, 9)))) for _ in range(3)]
        assert [(t.role, t.text) for t in chat.parse(chat.render(turns))] == turns


def test_conversations_with_nulls_and_loss_mask(spark):
    rows = [(1, 2, "assistant", "b<s>"), (1, 1, "user", None), (1, 3, "assistant", "é"), (None, None, None, "x"), (1, 1, "user", None)]
    made = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r.conv_id: (len(r.turns), r.loss_text) for r in made.collect()}
    assert found == {1: (4, "b<s>é"), None: (1, "")}


def test_a_filter_on_languages_does_not_predict_them_twice(spark, capsys):
    model = language.LanguageModel([], np.zeros((0, 0)), np.zeros((0, 8)), np.zeros(0))
    found = table(spark, ["some text"]).withColumn("l", language.language_column(model, F.col("text"))["language"])
    found.where(F.col("l") != "und").select("doc_id", "l").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw, sounds = random.Random(2), {"aa": "ba lo mi tu", "bb": "kra zed vux", "cc": "ñe ôu çi ré", "dd": "shi thy wro", "ee": "oio uae iei", "ff": "xq zk jv"}
    make = lambda k: " ".join("".join(draw.choices(sounds[k].split(), k=3)) for _ in range(12))
    rows = [(i, make(k), k) for i, k in enumerate(sorted(sounds) * 30)] + [(999, None, "aa"), (998, "x", None)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(make(k))[0] == k for k in sounds for _ in range(20))
    texts = table(spark, [None, "", "12 !?", make("cc")]).select("doc_id", language.language_column(model, F.col("text")).alias("l"))
    assert [r.l.language for r in texts.orderBy("doc_id").collect()] == ["und", "und", "und", "cc"]
    empty = language.fit_language_model(table(spark, []))
    assert empty.predict("text")[0] == "und"


def test_documents_without_any_label_stay(spark):
    kept = corpus_pipeline.identify_language(spark, table(spark, ["One text", "été", "12 !", "", None]), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (1, None)]


def test_winnowing_keeps_its_guarantee():
    draw = random.Random(4)
    shared = sentence(draw, 8)[:27]
    for _ in range(50):
        a, b = (winnowing.winnow(sentence(draw, 9) + "#" + shared + "#" + sentence(draw, 9)) for _ in range(2))
        assert set(a[0].tolist()) & set(b[0].tolist())
    hashes, places = winnowing.winnow("a" * 50)
    assert places.tolist() == list(range(15, 39)) and len(set(hashes.tolist())) == 1  # the rightmost of equal ones
    assert winnowing.likeness(hashes, hashes) == winnowing.likeness(*[winnowing.winnow(None)[0]] * 2) == 1
    assert len(winnowing.winnow("ab")[0]) == 1


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", " \n", "It's THE end<|endoftext|>of  Σίσυφος ΟΔΟΣ", "x" * 3000 + "йц" * 300, "naïve — 日本語 ½ 3rd 🙂🙂", "é don't\x1fgo"]
    encoded = bpe.encode_texts(table(spark, texts, extra=True), path).orderBy("doc_id").collect()
    for text, row in zip(texts, encoded, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 40])
def test_benchmark_overlap_equals_brute_force(spark, slice_bytes):
    draw = random.Random(6)
    items = [(k, sentence(draw, n)) for k, n in enumerate([15, 12, 10, 3, 1, 0])] + [(7, None), (None, "mu"), (8, "zz yy")]
    texts = [sentence(draw, 30) + " " + draw.choice(items[:4])[1] + " " + sentence(draw, 5) for _ in range(30)] + [None, "", "ZZ, yy!"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(table(spark, texts, True), bench, slice_bytes=slice_bytes).collect()}
    for i, text in enumerate(texts):
        w, hit, which = decontamination.words(text), set(), set()
        for item, passage in items:
            p = decontamination.words(passage) if item is not None else []
            size = min(10, len(p))
            for window in {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} if p else ():
                for k in range(len(w) - size + 1):
                    if tuple(w[k : k + size]) == window:
                        hit |= set(range(k, k + size))
                        which.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(which))


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(8)
    make = lambda toxic: sentence(draw, 30) + (f" {draw.choice(['rude', 'nasty'])} " if toxic else " ") + sentence(draw, 30)
    rows = [(i, make(i % 3 == 0), int(i % 3 == 0)) for i in range(600)] + [(900, None, 0), (901, "x", None)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert np.mean([(model.score(make(t)) >= 0.5) == t for t in (True, False) * 100]) > 0.95
    assert len(model.buckets) < 200 and 0 <= model.score(None) < 0.5
    nothing = toxicity.fit_toxicity_model(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert nothing.score("x") == 0.5


def test_page_text_without_site_parts(spark):
    page = (
        "<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<article><h1>Title {0}</h1><p>One &amp; <b>two</b><br>three {0}<p>Four {0}<div class='x'>Share this story</div>"
        "<section class='comments'>Nice!</section></article><div class=\"ad\">Buy</div><aside>More</aside><footer>(c)</footer>"
    )
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "<p>a\n b</p>c &lt;d&gt; <"), (10, "//b.example", "<p>x")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOne & two three 3\nFour 3"
    assert (found[8], found[9], found[10]) == ("", "a b\nc <d> <", "x")


def test_notices_of_one_section_are_left_out(spark):
    page = "<article><p>Text {0}<div>Notice of {1}</div></article>"
    pages = [(i, f"http://a.example/{s}/{i}", page.format(i, s)) for i, s in enumerate(["news"] * 8 + ["blog"] * 9 + ["shop"] * 7)]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(24)}


@pytest.mark.parametrize(
    "source,text",
    [
        ("<div class='content has-sidebar'><article><p>One</article><div class='sidebar'>Menu</div></div>", "One"),
        ("<div class='content has-sidebar'><p>One</div><div class='sidebar'>Menu</div>", "One"),
        ("<article class='post category-social'><p>One</article><article class='post'>Two</article>", "One\nTwo"),
        ("<div id='search-page'><article><p>One<div class='comments'><article class='comment'>No</article></div></article></div>", "One"),
        ("<div class='promo'><main><p>One</main></div>", "One"),
        ("<div><p>One</div><div class='comments'><article class='comment'>No</article></div>", "One"),
        ("<article>One</article><div class='related'><article>No</article></div>", "One"),
        ("<p>One <span class='ad'>No</span> two", "One\ntwo"),
    ],
)
def test_names_never_set_the_article_aside(source, text):
    assert html_text.Page(source).text() == text


@pytest.mark.parametrize("group_limit,batches", [(50_000, 2), (1, 5)])
def test_repeated_text_equals_brute_force(spark, group_limit, batches):
    draw, size = random.Random(9), 60
    passages = [sentence(draw, 25) for _ in range(4)]
    texts = [sentence(draw, draw.randint(1, 20)) + draw.choice(passages)[draw.randint(0, 30) :] + sentence(draw, 9) for _ in range(40)]
    texts += [None, "", "ab" * 90, "é" * 200, passages[0], passages[0], "short"]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + size] for d in data for k in range(len(d) - size + 1))
    cut = repeated_text.remove_repeated_text(table(spark, texts, True), length=size, batches=batches, group_limit=group_limit)
    found = {r.doc_id: bytes(r.kept) for r in cut.collect()}
    for i, d in enumerate(data):
        gone = {k + j for k in range(len(d) - size + 1) if seen[d[k : k + size]] > 1 for j in range(size)}
        assert found[i] == bytes(b for k, b in enumerate(d) if k not in gone)


def test_suffix_arrays_are_in_byte_order_and_merged(spark):
    texts = [sentence(random.Random(seed), 60).encode() for seed in (3, 4, 3)]
    index = repeated_text.SuffixIndex(spark)
    for text in texts:
        suffixes = [bytes(s) for s in repeated_text.anchored_suffixes(text, 60)[2]]
        assert suffixes and all(len(s) == repeated_text.PREFIX and s in text for s in suffixes)
        index.add(spark.createDataFrame([(s,) for s in suffixes], "suffix binary"))
    assert [size for size, _ in index.levels] == [2, 1]
    for _, level in index.levels:
        files = {}
        for row in level.select(F.input_file_name().alias("file"), "suffix").collect():
            files.setdefault(row.file, []).append(bytes(row.suffix))
        assert all(found == sorted(found) for found in files.values())
    assert {bytes(r.suffix) for r in index.repeated().collect()} == set(suffixes)


def test_personal_data_places_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = [
        "é mail a@b.example_c@d.example, ip 1.2.3.4.5.6.7.8 or 300.1.1.1",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112; call +1 (319) 555-5132.",
        None, "", "1" * 5000, "a" * 50_000 + "@", "+" * 3000 + "12",
    ]
    found = {r.doc_id: [(s.kind, s.value) for s in r.base] for r in pii.personal_data(table(spark, texts, True)).collect()}
    assert found[0] == [("email", "a@b.example"), ("email", "_c@d.example"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (319) 555-5132")]
    assert not any(found[i] for i in range(2, 7))
    clean = pii.redact_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert clean[1].text == "card [CARD] not 4111 1111 1111 1112; call [PHONE]." and clean[2].text is None and len(clean) == 7


def test_identifiers_are_learned_from_the_word_before(spark):
    texts = [f"write to contact: u{i}@mail.example today" for i in range(9)] + ["or contact: user_483920 now", "room 483920 is free"]
    found = {r.doc_id: [s.value for s in r.learned] for r in pii.personal_data(table(spark, texts)).collect()}
    assert found[9] == ["user_483920"] and found[10] == [] and found[0] == []


@pytest.mark.parametrize("after", [".", "-", ",", "...", "@ ", "+"])
def test_identifiers_before_signs(spark, after):
    # Made-up addresses and user names.
    texts = [f"write to contact: u{i}@mail.example today" for i in range(9)] + [f"or contact: user_48.3920{after}", "a." * 50_000]
    found = {r.doc_id: [s.value for s in r.learned] for r in pii.personal_data(table(spark, texts)).collect()}
    assert found[9] == ["user_48.3920"] and found[10] == []


@pytest.mark.parametrize("cue", ["user:", "id=", '{"user-id":"', "x=1;user=", "see https://a.example/users/", "user" + " " * 60, "user_" * 12 + ": "])
def test_identifiers_right_after_their_word(spark, cue):
    # Made-up addresses and user names.
    texts = [f"log {cue}u{i}@mail.example ok" for i in range(9)] + [f"log {cue}ab12345 ok", "log ab12345x ok"]
    found = {r.doc_id: [s.value for s in r.learned] for r in pii.personal_data(table(spark, texts)).collect()}
    assert found[9] == ["ab12345"] and found[10] == []


def test_words_that_mostly_precede_other_things_teach_nothing(spark):
    # Made-up addresses and names.
    texts = [f"ref:u{i}@mail.example" for i in range(6)] + ["ref: none"] + ["ref:none"] * 9 + ["ref:ab12345"]
    found = pii.personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert found[-1].learned == []


def test_keys_are_learned_from_the_word_before(spark):
    # Made-up keys.
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(9)]
    texts = [f'with token = "{key}" set' for key in keys] + ['with token = "ab12345" set', f"page {keys[0][::-1]} is free", 'a "b12345" c']
    found = {r.doc_id: [s.value for s in r.learned] for r in pii.personal_data(table(spark, texts)).collect()}
    assert all(found[i] == [key] for i, key in enumerate(keys)) and found[9] == ["ab12345"]
    assert found[10] == found[11] == []


def test_redaction_of_texts_with_very_many_values(spark):
    # Made-up addresses; some numbers are longer than others, so places don't repeat.
    draw = random.Random(5)
    values = [draw.choice(["10.0.0.1", "a@b.example", "7", "1.2.3.4567", "é"]) for _ in range(50_000)]
    marks = {"10.0.0.1": "[IP]", "a@b.example": "[EMAIL]"}
    began = time.monotonic()
    row = pii.redact_personal_data(table(spark, [" x ".join(values)])).first()
    assert row.text == " x ".join(marks.get(v, v) for v in values)
    assert time.monotonic() - began < 120


def test_overlapping_spans_give_one_mark(spark):
    draw = random.Random(6)
    for size in (1, 3, 1100):
        text = "".join(draw.choice("abcdé ") for _ in range(4 * size))
        spans = [(draw.choice(["ip", "id"]), at, at + draw.randint(1, 6)) for at in draw.sample(range(4 * size - 1), size)]
        rows = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind:string,start:int,end:int>>")
        expected, at = "", 0
        for start, end, kind in sorted((s, e, k) for k, s, e in spans):
            if start >= at:
                expected += text[at:start] + f"[{kind.upper()}]"
            at = max(at, end)
        assert rows.select(pii.redact(F.col("text"), F.col("spans"))).first()[0] == expected + text[at:]


def test_stages_with_null_and_repeated_ids(spark):
    # Made-up addresses and texts.
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, "write to a@b.example now"), (None, "nothing is here at all"), (1, "nothing is here at all"), (1, "or to c@d.example"), (1, None),
            (2, f"see {passage} eleven"), (2, "a clean text"), (None, passage)]
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], "doc_id long, text string, digest string, spans string, row string")
    clean = pii.redact_personal_data(docs)
    texts = [text and text.replace("a@b.example", "[EMAIL]").replace("c@d.example", "[EMAIL]") for _, text in rows]
    key = lambda pair: (str(pair[0]), str(pair[1]))
    assert clean.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=key) == sorted(((i, t) for (i, _), t in zip(rows, texts)), key=key)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([("b", passage)], "item_id string, text string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted(rows[:5] + [rows[6]], key=key)


def test_digest_of_conversation_turns(spark):
    rows = spark.createDataFrame([(5, 0, "user", "q"), (5, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    row = chat.digest_conversations(rows).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest() and row.loss_chars == 1
