"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.components import connected_components
from deskroute.llm.slices import in_slices
from deskroute.session import ensure_checkpoint_dir, run_dir

#: A fingerprint's 64 bits are read as 16 segments of 4 bits; a segment's bit count takes 3 bits.
SEGMENTS, SEGMENT_BITS, COUNT_BITS = 16, 4, 3
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text, as a signed number.

    A to Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle_words`` words votes with the bits of its XXH64; a bit is set if more than half
    of the runs have it. A text with fewer words votes once, as a whole; null or a text
    without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        votes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        votes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    octets = np.array(votes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(octets), 1 << 16):
        counts += np.unpackbits(octets[at : at + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(votes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column, as BIGINT."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in in_slices(texts)], pa.int64())

    return fingerprint(text)


def _popcount_cell(fingerprint: str) -> Column:
    """The fingerprint's bit count in each segment, packed into one BIGINT, each count plus 1."""
    cell = F.lit(0).cast("long")
    for s in range(SEGMENTS):
        bits = F.shiftrightunsigned(F.col(fingerprint), SEGMENT_BITS * s).bitwiseAND(2**SEGMENT_BITS - 1)
        cell = cell + F.shiftleft((F.bit_count(bits) + 1).cast("long"), COUNT_BITS * s)
    return cell


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Link distinct fingerprints that differ in at most 2 bits, without listing all pairs.

    ``fingerprints`` has one column of distinct BIGINT values. Returns ``fingerprint`` and
    ``other``; following the links reaches exactly what all pairs within 2 bits would reach.

    1. Each fingerprint becomes the vector of its segments' bit counts. Changing one bit
       changes one count by 1, so the Manhattan distance of two vectors is at most the
       number of differing bits.
    2. Range join on the grid of count vectors: two vectors within distance 2 share a cell
       at distance 1 or less from both. Cells that a single fingerprint reaches drop out.
    3. The rest are verified on the bits: two fingerprints differ in at most 2 bits exactly
       if changing at most one bit in each gives a common value, which lies in a shared cell.
       All fingerprints that reach a value are linked to the smallest of them, so a crowded
       value costs one link for each member instead of one for each pair.
    """
    (column,) = fingerprints.columns
    points = fingerprints.select(F.col(column).alias("fingerprint"))
    # A step is 0 for the fingerprint's own cell, or 1 more or less in one segment, by its number from 1.
    steps = [0, *(sign * (s + 1) for s in range(SEGMENTS) for sign in (1, -1))]
    cells = points.withColumn("centre", _popcount_cell("fingerprint")).select(
        "fingerprint", "centre", F.explode(F.array(*map(F.lit, steps))).alias("step")
    )
    move = F.signum("step").cast("long") * F.expr(f"shiftleft(1L, {COUNT_BITS} * (abs(step) - 1))")
    cells = cells.select("fingerprint", "step", (F.col("centre") + F.when(F.col("step") == 0, 0).otherwise(move)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    near = cells.join(shared, "cell", "left_semi")

    # Of the values one changed bit away, only those in the shared cell can be common ones.
    changed = F.expr(
        f"filter(transform(sequence(0, {SEGMENT_BITS - 1}), bit -> fingerprint ^ "
        f"shiftleft(1L, {SEGMENT_BITS} * (abs(step) - 1) + bit)), "
        "value -> bit_count(value) = bit_count(fingerprint) + signum(step))"
    )
    values = F.when(F.col("step") == 0, F.array("fingerprint")).otherwise(changed)
    reached = near.select("fingerprint", F.explode(values).alias("value"))
    hubs = reached.groupBy("value").agg(F.min("fingerprint").alias("other"), F.count("*").alias("n")).where("n > 1")
    return reached.join(hubs, "value").where("fingerprint != other").select("fingerprint", "other").distinct()


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Fingerprint every document and group those within 2 bits, directly or over others.

    Returns one row for each input row: ``id_column``, ``fingerprint`` (BIGINT) and
    ``component_id``, the smallest id in the row's group, itself included. Null and empty
    texts have fingerprint 0 and are linked like any other. Repeated rows stay repeated; a
    group with no id at all has a null ``component_id``. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = documents.select(
        F.col(id_column).alias("id"), simhash_column(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint")))
    grouped = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Ids may be null or repeated: rows are told apart by a number of their own, and a row
    without an id is kept only if its whole group has none.
    """
    folder = run_dir(documents.sparkSession, "numbered-documents")
    # Written down, since the numbers could differ if they were made again.
    documents.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = documents.sparkSession.read.parquet(folder)
    key = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col("_row").alias("row"))
    kept = (
        near_duplicates(rows.select(key.alias("key"), F.col(text_column).alias("text")), "key", "text", shingle_words)
        .where("key.row = component_id.row")
        .select(F.col("key.row").alias("_row"))
    )
    return rows.join(kept, "_row", "left_semi").select(*documents.columns)
