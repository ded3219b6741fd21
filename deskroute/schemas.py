"""Record layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("reporter", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("assignee_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("resolution", T.StringType()),
    ]
)
TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("build_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("build_id", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
