"""The trie of all conversations: one node for each distinct beginning that any of them has.

Every turn gets a fixed-width id, so a conversation is a byte string and its beginnings are
that string's turn-aligned prefixes. Spark sorts the strings into ranges; a task reads its range
in pieces and puts each into an adaptive radix tree. Only nodes on the way to a piece's first or
last string can have members elsewhere. These few are closed in a last pass over the pieces'
edges; all others are complete at once. A beginning that very many conversations share is
thereby counted in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.radix_tree import Node, edge_nodes, insert
from deskroute.session import ensure_checkpoint_dir, run_dir

#: A turn's id: the beginning of a SHA-256 of role and text, then the text's bytes as a number.
HASH_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = HASH_BYTES + LENGTH_BYTES

NODE_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
#: An open node (``node`` is set) has counts of its closed children only, and ``ends`` in place of a digest.
PART_SCHEMA = NODE_SCHEMA + ", parent binary, node binary, ends string, text_bytes bigint, task int, place bigint"
CLOSED_SCHEMA = NODE_SCHEMA + ", parent binary, node binary"


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _ends_text(members: list[int | None]) -> str:
    return ",".join(str(m) for m in sorted(m for m in members if m is not None))


_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _digest(members: list[int | None]) -> str:
    return hashlib.sha256(_ends_text(members).encode()).hexdigest() if members else _NO_ENDS


def piece_nodes(root: Node, task: int, places: Iterator[int]) -> Iterator[dict]:
    """The trie nodes of one radix tree: those at whole turns, whatever nodes the tree has.

    Closed nodes come as they will be returned. Open ones come in depth-first order, marked by
    ``node``, a digest of their beginning; closed children of an open node name it as ``parent``.
    """
    first, last = edge_nodes(root)
    is_open = {id(node) for node in (*first, *last)}
    order, todo = [], [(root, b"", -1)]
    while todo:
        node, before, start = todo.pop()
        key = before + node.path
        order.append((node, key, start))
        todo.extend((child, key, len(key)) for child in node.children())
    opened: dict[int, list[dict]] = {}
    for node, key, start in reversed(order):
        n, least = len(node.members), None
        for member in node.members:
            least = _least(least, member)
        leaves = saved = 0
        top: list[dict] = []  # closed trie nodes below, whose parent hasn't been reached yet
        for child in node.children():
            below_n, below_least, below_leaves, below_saved, below_top = child.found
            n, least, leaves, saved = n + below_n, _least(least, below_least), leaves + below_leaves, saved + below_saved
            top += below_top
            child.found = None
        members = node.members if len(key) % TURN_BYTES == 0 else []
        for depth in range(len(key) // TURN_BYTES, start // TURN_BYTES, -1):
            end = depth * TURN_BYTES
            text_bytes = int.from_bytes(key[max(end - LENGTH_BYTES, 0) : end])
            row = {"conv_id": least, "depth": depth, "n_convs": n, "n_children": len(top)}
            if id(node) in is_open:
                name = hashlib.sha256(key[:end]).digest()[:HASH_BYTES]
                for child in top:
                    child["parent"] = name
                yield from top
                row |= {"n_leaves": leaves, "saved_tokens": saved, "node": name, "text_bytes": text_bytes}
                opened.setdefault(id(node), []).append(row | {"ends": _ends_text(members), "task": task})
                leaves, saved, top = 0, 0, []
            else:
                for child in top:
                    child["parent_conv_id"] = least
                yield from top
                leaves, saved = leaves or 1, saved + (n - 1) * text_bytes
                top = [row | {"n_leaves": leaves, "saved_tokens": saved, "ends_sha256": _digest(members)}]
            members = []
        node.found = n, least, leaves, saved, top
    shared = {id(node) for node in first}
    for node in (*first, *(node for node in last if id(node) not in shared)):
        for row in reversed(opened.get(id(node), [])):
            yield row | {"place": next(places)}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(","))])


def _read_pieces(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        task, places = TaskContext.get().partitionId(), count()
        root, held = Node(b""), 0
        for batch in batches:
            for conv_id, key in zip(batch["conv_id"].to_pylist(), batch["key"].to_pylist()):
                insert(root, key, conv_id)
                held += len(key) + TURN_BYTES
                if held >= piece_bytes:
                    yield from piece_nodes(root, task, places)
                    root, held = Node(b""), 0
        if held:
            yield from piece_nodes(root, task, places)

    yield from _batches(rows(), _arrow_schema(PART_SCHEMA))


def _close_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge open nodes that come in depth-first order; memory is bounded by the longest conversation."""

    def close(way: list[dict]) -> dict:
        row = way.pop()
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["text_bytes"]
        if way:
            above = way[-1]
            row["parent"] = above["node"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
        return row | {"ends_sha256": row["digest"].hexdigest()}

    def rows() -> Iterator[dict]:
        way: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                depth, ends = row["depth"], row["ends"].encode()
                if depth < len(way) and way[depth]["node"] == row["node"]:
                    known = way[depth]
                    known["conv_id"] = _least(known["conv_id"], row["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        known[name] += row[name]
                    if ends:
                        known["digest"].update(b"," + ends if known["ends"] else ends)
                        known["ends"] = True
                    continue
                while len(way) > depth:
                    yield close(way)
                way.append(row | {"digest": hashlib.sha256(ends), "ends": bool(ends)})
        while way:
            yield close(way)

    schema = _arrow_schema(CLOSED_SCHEMA)
    yield from _batches(({name: row[name] for name in schema.names} for row in rows()), schema)


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None, piece_bytes: int = 1 << 20) -> DataFrame:
    """One row for each distinct sequence of first turns in a table (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, null first, then by role and text; a null role or text is empty and
    repeated rows stay. ``members`` may list conversations (``conv_id``) that have no turn; they
    belong to the root only. Rows with a null ``conv_id`` form one conversation, which counts but
    is never named. Other columns are ignored. No conversation at all gives no node. A task takes
    conversations until their ids fill ``piece_bytes``, which bounds its memory.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs`` and ``n_children``; ``n_leaves``, the ends below the node;
    ``saved_tokens``, the text bytes in the node and below it that a shared prefix spares; and
    ``ends_sha256``, a digest of the conversations that end here. These two tell where a cache of
    prefixes pays, and whether two tries hold the same conversations.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps "ab" + "c" apart from "a" + "bc".
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    turn_id = F.concat(F.substring(F.sha2(named, 256), 1, 2 * HASH_BYTES), F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"))
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.struct("turn", role.alias("role"), turn_id.alias("id")).alias("turn"))
    if members is not None:
        turns = turns.unionByName(members.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    # Lists leave out the null turns that conversations without any have here.
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["id"])
    paths = turns.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key")).checkpoint()

    folder = run_dir(spark, "prefix-trie")
    placed = paths.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    placed.mapInArrow(lambda batches: _read_pieces(batches, piece_bytes), PART_SCHEMA).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts")
    # A few rows for each piece: the nodes on its two edges.
    edges = parts.where(F.col("node").isNotNull()).repartition(1).sortWithinPartitions("task", "place")
    edges.mapInArrow(_close_edges, CLOSED_SCHEMA).write.parquet(f"{folder}/closed")
    closed = spark.read.schema(CLOSED_SCHEMA).parquet(f"{folder}/closed")

    names = [column.split()[0] for column in NODE_SCHEMA.split(", ")]
    inner = parts.where(F.col("node").isNull())
    below_edge = inner.where(F.col("parent").isNotNull()).select(*names, "parent").unionByName(closed.select(*names, "parent"))
    parents = closed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    joined = below_edge.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("parent_id"))
    return inner.where(F.col("parent").isNull()).select(*names).unionByName(joined.select(*names))
