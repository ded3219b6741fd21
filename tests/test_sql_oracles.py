"""Each query with a reference SQL statement must return the same rows as DuckDB does."""

import math

import duckdb
import pytest

from deskroute.plans import corpus_jobs, stream_jobs, text_jobs

TABLES = ["labeled_ticket", "open_ticket", "stopword", "ticket_message", "build_request", "model_release"]
CASES = [
    ("label_index", corpus_jobs.label_index, corpus_jobs.LABEL_INDEX_SQL),
    ("label_variants", corpus_jobs.label_variants, corpus_jobs.LABEL_VARIANTS_SQL),
    ("training_projection", corpus_jobs.training_projection, corpus_jobs.TRAINING_PROJECTION_SQL),
    ("text_remove_stopwords", text_jobs.text_remove_stopwords, text_jobs.STOPWORD_REMOVAL_SQL),
    ("validate_ticket_messages", stream_jobs.validate_ticket_messages, stream_jobs.MESSAGE_STATUS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, job, sql):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = _rows(con.sql(sql).fetchall())
    got = _rows(job(spark, path).collect())
    assert got == expected
