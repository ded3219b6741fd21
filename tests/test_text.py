import pytest
from pyspark.sql import functions as F

from deskroute.functions.text import clean, normalize, raw_tokens, remove_stopwords
from deskroute.plans import text_jobs
from deskroute.sources.tables import read_table

from plain_rules import clean as ref_clean
from plain_rules import normalize as ref_normalize
from plain_rules import remove_stopwords as ref_remove
from plain_rules import tokenize as ref_tokenize

GOLDEN_STOPWORDS = ["mohon", "pak", "di", "yang", "dan", "dua", "br"]
# (input, normalised, cleaned); made-up complaint snippets for the test.
GOLDEN = [
    ("pungli sekolah", "pungli sekolah", "pungli sekolah"),
    ('Mohon PAK, jalan "rusak"<br />di RT 05!', "mohon pak jalan rusak di rt", "jalan rusak rt"),
    ("x a b c y", "x b y", "x b y"),
    ("a jalan b", "a jalan b", "a jalan b"),
    ("jalan a  b rusak", "jalan rusak", "jalan rusak"),
    ("satu<br>dua<BR />tiga<br/>empat", "satu br dua tiga br empat", "satu tiga empat"),
    ("café über", "caf ber", "caf ber"),
    ("jl2an r4ya", "jl an ya", "jl an ya"),
    ("jalan\trusak\njalan", "jalan rusak jalan", "jalan rusak jalan"),
    ("yang dan di", "yang dan di", ""),
    ("12345", "", ""),
    ("", "", ""),
    (None, "", ""),
    ("İstanbul", "i stanbul", "i stanbul"),
]

ODD = [
    "a b  ", "  ", " a", "A  b", "x y", "tab\tend\t", "emoji 😀 a b", "<br /> <br/>", '"quoted"',
    "UPPER Case MiXed", "ü ö ä ß", "kK", "   lead", "trail   ", "z", "di di di", "Yang di  jalan di",
]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, t string")


def test_golden_cleaning(spark):
    df = _frame(spark, [g[0] for g in GOLDEN]).select(
        "id", normalize("t").alias("n"), clean("t", GOLDEN_STOPWORDS).alias("c")
    )
    got = {r.id: (r.n, r.c) for r in df.collect()}
    for i, (_, n, c) in enumerate(GOLDEN):
        assert got[i] == (n, c), GOLDEN[i]


def test_stopword_removal_keeps_raw_pieces(spark):
    df = _frame(spark, ["Yang di  jalan di", "a b  ", "", "  "])
    got = [r.s for r in df.orderBy("id").select(remove_stopwords("t", ["yang", "di"]).alias("s")).collect()]
    assert got == ["Yang  jalan", "a b", "", ""]


def test_tokenize_golden(spark):
    df = _frame(spark, ["", "A  b", " a", "a b  ", "  "])
    got = [r.w for r in df.orderBy("id").select(raw_tokens("t").alias("w")).collect()]
    assert got == [[""], ["a", "", "b"], ["", "a"], ["a", "b"], []]


@pytest.mark.parametrize("table", ["open_ticket", "labeled_ticket"])
def test_cleaning_matches_plain_rules(spark, small, data_dir, table):
    stops = [r.word for r in read_table(spark, small, "stopword").collect() if r.word is not None]
    for folder in (small, f"{data_dir}/odd"):
        rows = read_table(spark, folder, table).select("description").collect()
        values = [r.description for r in rows] + ODD
        df = _frame(spark, values).select(
            "id",
            normalize("t").alias("n"),
            remove_stopwords("t", stops).alias("s"),
            clean("t", stops).alias("c"),
            raw_tokens("t").alias("w"),
        )
        for r in df.collect():
            v = values[r.id]
            assert r.n == ref_normalize(v), v
            assert r.s == ref_remove(v, stops), v
            assert r.c == ref_clean(v, stops), v
            assert r.w == ref_tokenize(v), v


def test_clean_laws(spark, small):
    stops = ["dan", "di"]
    t = read_table(spark, small, "open_ticket").select("id", "description")
    df = t.select(
        clean("description", stops).alias("c"),
        F.expr("upper(coalesce(description, ''))").alias("u"),
    ).select("c", clean("u", stops).alias("cu"))
    for r in df.collect():
        assert r.c == r.cu
        assert all(w not in stops for w in r.c.split(" ") if r.c)


def test_text_jobs_shapes(spark, small):
    n = read_table(spark, small, "open_ticket").count()
    for job in (text_jobs.text_normalize, text_jobs.text_clean, text_jobs.ticket_summary, text_jobs.tokenize):
        assert job(spark, small).count() == n


def test_empty_description_reasons(spark, data_dir):
    folder = f"{data_dir}/odd"
    stops = [r.word for r in read_table(spark, folder, "stopword").collect() if r.word is not None]
    out = {r.id: r.reason for r in text_jobs.empty_description_tickets(spark, folder).collect()}
    for r in read_table(spark, folder, "open_ticket").collect():
        d = r.description
        if ref_clean(d, stops) != "":
            assert r.id not in out
            continue
        if d is None:
            expected = "null"
        elif d.strip() == "":
            expected = "empty"
        elif ref_normalize(d) != "":
            expected = "stopwords"
        else:
            expected = "no_letters"
        assert out[r.id] == expected
