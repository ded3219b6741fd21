"""Near-duplicate documents by MinHash signatures in an inverted index of coordinate values.

A signature has a fixed number of coordinates, and two documents agree on each with a chance
equal to the Jaccard similarity of their shingle sets. Documents are posted under the values of
their coordinates, and only pairs that meet often enough are compared on their full sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.llm.components import connected_components, merged
from deskroute.llm.slices import in_slices
from deskroute.session import run_dir

COORDINATES = 64
#: Parts of the hash range in which shared shingles are counted to rule out pairs.
PARTS = 64
#: One odd factor for each coordinate.
_FACTORS = np.random.default_rng(20240101).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct XXH64 hashes of every run of ``words`` words, A to Z lower-cased.

    Words are split at ASCII white space. A text with fewer words is one run; null or a text
    without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(found) - words + 1)].tolist()
    stops = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, stops)), np.uint64, len(starts)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest of the hashes, each multiplied by the coordinate's factor."""
    smallest = np.full(COORDINATES, (1 << 32) - 1, dtype=np.uint32)
    for at in range(0, len(hashes), 4096):
        values = (hashes[at : at + 4096, None] * _FACTORS) >> np.uint64(32)
        smallest = np.minimum(smallest, values.min(axis=0).astype(np.uint32))
    return smallest


def least_matches(similarity: float, missed: float = 1e-8) -> int:
    """How many coordinates a pair this similar shares, but for a chance of at most ``missed``."""
    chance = lambda k: math.comb(COORDINATES, k) * similarity**k * (1 - similarity) ** (COORDINATES - k)
    total, k = chance(0), 0
    while total <= missed:
        k += 1
        total += chance(k)
    return k


def _signatures(text: Column, words: int) -> Column:
    @F.arrow_udf("n long, digest binary, signature array<int>")
    def signed(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for value in in_slices(texts):
            hashes = shingles(value, words)
            sizes.append(len(hashes))
            digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            signatures.append(signature(hashes).view(np.int32))
        flat = pa.array(np.concatenate(signatures) if signatures else np.empty(0, np.int32), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32()), flat)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["n", "digest", "signature"]
        )

    return signed(text)


def _shingle_lists(text: Column, words: int) -> Column:
    @F.arrow_udf("array<long>")
    def listed(texts: pa.Array) -> pa.Array:
        found = [shingles(t, words).view(np.int64) for t in in_slices(texts)]
        return pa.array(found, pa.list_(pa.int64()))

    return listed(text)


def _posts(classes: DataFrame, needed: int) -> DataFrame:
    """(token, node): each signature posted under its rarest coordinate values that others share.

    Signatures with ``needed`` common values can't all lie outside of the first
    ``COORDINATES - needed + 1`` values of either one, whatever the order. In order of frequency
    the values that nobody else has come first; a signature with too many of them has no partner.
    """
    value = F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)
    tokens = classes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(value).alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    found = tokens.join(merged(shared), "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("shared"))
    first = found.where(F.size("shared") >= needed).select("node", F.explode(F.expr(f"slice(shared, 1, size(shared) - {needed - 1})")).alias("post"))
    return first.select("post.token", "node")


def _similar(pairs: DataFrame, sets: DataFrame, needed: int, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) that share enough coordinates and then enough shingles."""
    a, b = (sets.select(*[F.col(c).alias(f"{side}_{c}") for c in sets.columns]) for side in "ab")
    both = merged(pairs).join(merged(a), F.col("node") == F.col("a_node")).join(merged(b), F.col("other") == F.col("b_node"))
    met = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return both.where((met >= needed) & ((100 + percent) * common >= percent * (F.col("a_n") + F.col("b_n")))).select("node", "other")


def _with_group(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(merged(connected_components(links)), "node", "left").withColumn("component", F.coalesce("component", "node"))


def _pairs_between_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that can still be similar, by their rarest shingles.

    Sets this similar share one of the first shingles of each, in order of frequency. Where they
    first meet, what is left of both must suffice; sets with many shingles of their own meet late.
    Each set also counts its shared shingles in ``PARTS`` parts of the hash range. Two sets have no
    more in common than the smaller count of each part adds up to, which rules out most others.
    """
    words = sets.select("node", F.explode("shingles").alias("shingle"))
    order = words.groupBy("shingle").agg(F.count("*").alias("held"))
    ranked = words.join(merged(order.where("held > 1")), "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("first"),
        F.array(*[F.count_if(F.pmod("shingle", F.lit(PARTS)) == part) for part in range(PARTS)]).alias("parts"),
    )
    # Shingles of a single set come first of all; they only shift the places of the others.
    ranked = ranked.join(merged(sets.select("node", "n", "component")), "node").withColumn("own", F.col("n") - F.size("first"))
    reach = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1
    posts = (
        ranked.withColumn("open", (reach - F.col("own")).cast("int"))
        .where("open > 0")
        .withColumn("first", F.expr("slice(first, 1, greatest(open, 0)).shingle"))
        .select("node", "n", "component", "parts", "own", F.expr("slice(first, 1, 16)").alias("begin"), F.posexplode("first").alias("at", "shingle"))
        .select("node", "n", "component", "parts", "shingle", F.expr("slice(begin, 1, at)").alias("before"), (F.col("n") - F.col("own") - F.col("at")).alias("left"))
    )
    a, b = posts.alias("a"), posts.alias("b")
    in_parts = sum((F.least(F.col("a.parts")[part], F.col("b.parts")[part]) for part in range(1, PARTS)), F.least(F.col("a.parts")[0], F.col("b.parts")[0]))
    enough = lambda common: (100 + percent) * common >= percent * (F.col("a.n") + F.col("b.n"))
    can_be = enough(F.least("a.left", "b.left")) & enough(in_parts)
    # A pair that has met under one of the sixteen shingles before needn't come again.
    is_new = (F.col("a.component") != F.col("b.component")) & ~F.arrays_overlap("a.before", "b.before")
    near = a.join(merged(b), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & can_be & is_new)
    return near.select(F.col("a.node").alias("node"), F.col("b.node").alias("other")).distinct()


def near_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns one row for each input row: ``id_column``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over such pairs, itself included. Texts without words (null,
    empty, blank) have no shingle and are linked with nothing. Repeated rows stay repeated; a
    group with no id at all has a null ``component_id``. Other columns are ignored. A pair at the
    very limit is missed with a chance of at most 1 in 100 million, no other link is lost.

    1. Texts with equal sets become one node, however many there are.
    2. Nodes are posted under coordinate values. In each list all nodes are compared with the
       first one only, so a list costs as many pairs as it has members.
    3. Lists that lie in one group are settled. Nodes of the others are compared across groups.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    needed = least_matches(percent / 100)
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.unhex(F.md5(F.col(text_column).cast("binary"))).alias("text_key"))
    signed = stored(docs.select("id", "text_key", _signatures(F.col("text"), words).alias("s")).select("id", "text_key", "s.*"), "signatures")
    classes = signed.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min("text_key").alias("text_key"), F.any_value("n").alias("n"), F.any_value("signature").alias("signature")
    )
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    posts = stored(_posts(classes, needed), "posts")

    live = classes.join(merged(posts.select("node").distinct()), "node").select("node", "n", "signature", "text_key")
    # Copies of a text are put together before texts are dealt out by it.
    texts = docs.groupBy("text_key").agg(F.any_value("text").alias("text"))
    sets = live.join(merged(texts), "text_key").select("node", "n", "signature", _shingle_lists(F.col("text"), words).alias("shingles"))
    sets = stored(sets, "sets")

    heads = posts.groupBy("token").agg(F.min("node").alias("other"))
    pairs = posts.join(merged(heads), "token").where("node != other").select("node", "other").distinct()
    links = stored(_similar(pairs, sets, needed, percent), "links-to-heads")
    grouped = stored(_with_group(sets.select("node"), links), "groups")
    mixed = posts.join(merged(grouped), "node").groupBy("token").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    unsettled = posts.join(merged(mixed), "token", "left_semi").select("node").distinct()
    rest = _pairs_between_groups(sets.join(merged(grouped), "node").join(merged(unsettled), "node", "left_semi"), percent)
    links = links.unionByName(stored(_similar(rest, sets, needed, percent), "links-between-groups"))

    named = _with_group(classes.select("node", "digest", "first_id"), links)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(merged(smallest), "component").select("digest", "component_id")
    return signed.join(labels, "digest", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
