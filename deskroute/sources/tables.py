"""Batch sources: ticket tables in Parquet or over JDBC, and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.schemas import TICKET_COLUMNS, TICKET_SCHEMA

# The stop list is read to the driver and compiled into the cleaning expression, so
# its size is checked before it is collected.
MAX_STOPWORDS = 100_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# A file with a single row group is one split; fewer splits than this are dealt out again.
MIN_PARTITIONS = 8


def spread(df: DataFrame, min_partitions: int = MIN_PARTITIONS) -> DataFrame:
    """Deal a frame read as fewer than ``min_partitions`` file splits out to that many.

    The default only concerns small files, on any cluster; larger tables keep their splits.
    """
    return df.repartition(min_partitions) if df.rdd.getNumPartitions() < min_partitions else df


def conform_tickets(df: DataFrame, required: tuple[str, ...] = ("description", "assignee")) -> DataFrame:
    """Check and cast a ticket frame to the declared ticket schema.

    Fails when a column training needs is missing; any other missing column becomes
    null so older extracts still load. Values are not changed otherwise.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"ticket table lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in TICKET_SCHEMA.fields:
        src = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_tickets(spark: SparkSession, path: str, *, min_partitions: int = MIN_PARTITIONS) -> DataFrame:
    """Read a Parquet ticket table with its declared schema, split across tasks."""
    return spread(conform_tickets(spark.read.parquet(path)), min_partitions)


def scan_tickets_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    user: str | None = None,
    password: str | None = None,
    partition_column: str = "id",
    num_partitions: int = 64,
    driver: str | None = None,
) -> DataFrame:
    """Read a ticket table over JDBC in ``num_partitions`` parallel range reads.

    Credentials travel as connection properties, never inside the URL. The id range
    comes from one small ``min``/``max`` query so the split follows the data.
    """
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option(
            "query",
            f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
        )
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None and bounds[0] is not None:
        lo, hi = int(bounds[0]), int(bounds[1])
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lo)
            .option("upperBound", hi + 1)
            .option("numPartitions", max(1, num_partitions))
        )
    return conform_tickets(reader.load())


def load_stopwords(df: DataFrame, column: str = "word") -> list[str]:
    """Collect the distinct stop words exactly as stored (bounded, size-checked)."""
    words = df.select(F.col(column).alias("w")).where(F.col("w").isNotNull()).distinct()
    rows = words.limit(MAX_STOPWORDS + 1).collect()
    if len(rows) > MAX_STOPWORDS:
        raise ValueError(f"stop list has more than {MAX_STOPWORDS} entries")
    return sorted(r.w for r in rows)


def read_stopwords(spark: SparkSession, tables_dir: str) -> list[str]:
    return load_stopwords(read_table(spark, tables_dir, "stopword"))


__all__ = [
    "TICKET_COLUMNS",
    "table_path",
    "read_table",
    "spread",
    "conform_tickets",
    "scan_tickets",
    "scan_tickets_jdbc",
    "load_stopwords",
    "read_stopwords",
]
