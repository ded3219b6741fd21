import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from pyspark.sql import functions as F

from deskroute.operators.store import ModelStore
from deskroute.plans.models import fit_from_tables
from deskroute.plans.stream_jobs import batch_versions, ticket_stream_source
from deskroute.session import run_dir
from deskroute.sources.tables import read_table


def _requests(spark, rows):
    # Made-up build-topic messages.
    return spark.createDataFrame(rows, "request_id long, kind string, body string, sent_at string").withColumn(
        "sent_at", F.to_timestamp("sent_at")
    )


def test_saves_at_the_same_time_take_different_versions(spark):
    store = ModelStore(spark, f"{run_dir(spark, 'version_test')}/models")
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda _: store.take_version(), range(16)))
    assert sorted(taken) == list(range(1, 17))


def test_batches_list_every_recorded_version(spark, small):
    store = ModelStore(spark, f"{run_dir(spark, 'batch_versions_test')}/models")
    router = fit_from_tables(spark, small).router
    store.save(router, published_at=dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    store.save(router, published_at=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    store.save(router, publish=False)
    rows = {r.model_version: r.tickets for r in batch_versions(spark, small, store).collect()}
    assert rows == {1: ticket_stream_source(spark, small).count(), 2: 0}
