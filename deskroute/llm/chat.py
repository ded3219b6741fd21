"""Render conversations as training text that can be parsed back into the same turns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that end or begin something in the template. Escaping puts one more backslash
#: after the opening sign, unescaping takes one away.
_CONTROL = re.compile(r"(\[|<<|<)(\\*)(/?INST\]|/?s>|/?ROLE\b)")
_ESCAPED = re.compile(r"(\[|<<|<)\\(\\*)(/?INST\]|/?s>|/?ROLE\b)")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<s>(?P<assistant>.*?)</s>"
    r"|<<ROLE (?P<role>[^>]*)>>(?P<other>.*?)<</ROLE>>",
    re.DOTALL,
)


@dataclass(frozen=True)
class Turn:
    """A turn read from formatted text; ``start`` and ``end`` enclose its text there."""

    role: str
    text: str
    start: int
    end: int


def _wrap(role: str, text: str) -> str:
    if role == "user":
        return f"[INST] {text} [/INST]"
    if role == "assistant":
        return f"<s>{text}</s>"
    return f"<<ROLE {quote(role, safe='')}>>{text}<</ROLE>>"


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; raises ValueError where the grammar breaks."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        body = found.lastgroup
        role = unquote(found["role"]) if body == "other" else body
        turns.append(Turn(role, _ESCAPED.sub(r"\1\2\3", found[body]), found.start(body), found.end(body)))
        at = found.end()
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """Format (role, text) pairs, escaping only the texts that wouldn't come back unchanged.

    Each turn is parsed back after rendering. As long as the result isn't exactly the source
    turn, its control strings are escaped and it is tried again; one escape is enough, since
    an escaped text has no control string left.
    """
    pieces = []
    for role, text in turns:
        piece = _wrap(role, text)
        while not _comes_back(piece, role, text):
            piece = _wrap(role, _CONTROL.sub(r"\1\\\2\3", text))
        pieces.append(piece)
    return "".join(pieces)


def _comes_back(piece: str, role: str, text: str) -> bool:
    try:
        return [(turn.role, turn.text) for turn in parse(piece)] == [(role, text)]
    except ValueError:
        return False


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation of a table (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the places of the assistant texts
    in it (start and end in code points), which are the loss mask. Turns go by ``turn``, null
    first, and by role and text where it is equal; repeated rows stay. A null role or text is
    empty. Rows with a null ``conv_id`` form one conversation.

    A formatted conversation is a single value, so one task puts it together; memory is
    bounded by the longest conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.arrow_udf("formatted string, loss_spans array<array<int>>")
    def formatted(conversation: pa.Array) -> pa.Array:
        texts = [render([(t["role"], t["text"]) for t in turns]) for turns in conversation.to_pylist()]
        spans = [[[t.start, t.end] for t in parse(text) if t.role == "assistant"] for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.list_(pa.int32())))], names=["formatted", "loss_spans"]
        )

    return grouped.select("conv_id", formatted("turns").alias("made")).select("conv_id", "made.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again, adding ``turns`` (role, text) and ``loss_text``.

    ``loss_text`` is the unescaped text under the loss mask, all of it in order.
    """

    @F.arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def parsed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turns, losses = [], []
        for text, masked in zip(texts.to_pylist(), spans.to_pylist()):
            turns.append([{"role": t.role, "text": t.text} for t in parse(text)])
            losses.append("".join(_ESCAPED.sub(r"\1\2\3", text[start:end]) for start, end in masked))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(turns, kind), pa.array(losses, pa.string())], names=["turns", "loss_text"]
        )

    return formatted.withColumn("read", parsed("formatted", "loss_spans")).select("*", "read.*").drop("read")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and return digests of what is read back from the formatted text."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_back(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
