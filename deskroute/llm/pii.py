"""Personal data in texts: fixed formats, and identifiers learned from the words before them.

Everything is built from Spark's own functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.session import ensure_checkpoint_dir

#: Formats with a known shape. Possessive quantifiers keep long runs of digits or letters
#: from being tried again at every character; they match what greedy ones would.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "phone": "+"}
#: Tokens that could be an identifier: at least 5 letters, digits or joining signs, 3 of them digits.
#: Joining signs count only between the others, so a full stop after an identifier isn't part of it.
IDENTIFIER = (
    r"(?<![A-Za-z0-9_@.+-])(?=(?:[A-Za-z_@.+-]*+[0-9]){3})(?=[A-Za-z0-9_@.+-]{4}[@.+-]*+[A-Za-z0-9_])"
    r"[A-Za-z0-9_]++(?:[@.+-]++[A-Za-z0-9_]++)*+"
)
#: Identifiers that look random, as keys and passwords do: long, and switching often from letters to digits.
RANDOM = r"^(?=(?:[0-9_-]*+[A-Za-z_-]++[0-9]){4})[A-Za-z0-9_-]{20,}$"
LEARNED = "id"
#: Arrays are added up in blocks of this size, as each step of an aggregate copies its result.
BLOCK = 512
_WORD = r"\p{L}\p{M}\p{N}_"
#: The words of a text, each with the signs after it: ``user-id:ab1`` is ``user-id:`` and ``ab1``.
#: A value written right after its word, as in ``ip=10.0.0.1`` or ``tel:+1``, starts a new one.
_SIGNS = rf"(?:(?!\+[0-9])[^\s{_WORD}])*+"
WORDS = rf"[{_WORD}]++(?:(?:[.+-]\p{{L}}|(?<=[0-9])[.-][0-9])[{_WORD}]*+)*+{_SIGNS}|[^\s{_WORD}]{_SIGNS}"
#: What stands before a value, back to white space; nothing if the value starts within a word.
_BEFORE = rf"(?<!\S)(\S++)(?:\s++|(?<![{_WORD}]))\z"
#: Space between a word and the signs after it, so that ``token = "`` reads as one word.
_SPACE_BEFORE_SIGNS = rf"(?<!\s)\s++(?=(?!\+[0-9])[^\s{_WORD}])"
_SPAN = "struct<kind:string,start:int,end:int,value:string,cue:string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not again for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's numbers, all up to it combined: their sum, or the greatest. None is negative."""

    def up_to(part: Column) -> Column:
        step = lambda done, n: F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), n)))
        return F.aggregate(part, F.array().cast("array<int>"), step)

    def in_blocks(whole: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(whole), F.lit(BLOCK)), lambda at: at < F.size(whole))
        return _let(F.transform(starts, lambda at: up_to(F.slice(whole, at + 1, BLOCK))), joined)

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), up_to(F.transform(blocks, lambda block: F.element_at(block, -1))))
        shifted = F.zip_with(
            blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda block, b: F.transform(block, lambda n: combine(b, n))
        )
        return F.flatten(shifted)

    return _let(numbers, in_blocks)


def _joined_signs(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), _SPACE_BEFORE_SIGNS, "")


def _words(text: Column) -> Column:
    """Lower-cased words of a text, as they are counted and as they stand before values."""
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of the pattern's matches with their places in code points and the word before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Cutting at n matches leaves n + 1 gaps; the last has no match after it.
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), values.alias("value"), F.concat(F.array(F.lit("")), values).alias("last")
    )
    length = lambda part: F.char_length(part["gap"]) + F.coalesce(F.char_length(part["value"]), F.lit(0))

    def span(part: Column, end: Column) -> Column:
        # Without a space since the last value, that value belongs to the word before this one.
        before = F.regexp_extract(_joined_signs(F.concat(part["last"], part["gap"])), _BEFORE, 1)
        cue = F.coalesce(F.try_element_at(_words(before), F.lit(-1)), F.lit(""))
        start = end - F.char_length(part["value"])
        return F.when(
            part["value"].isNotNull(),
            F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"), cue.alias("cue")),
        )

    placed = lambda cut: F.zip_with(cut, _running(F.transform(cut, length), lambda a, b: a + b), span)
    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(F.size(values) > 0, F.filter(_let(parts, placed), lambda found: found.isNotNull())).otherwise(none)


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, found in one pass over both in order."""
    far = 2**31 - 1
    tagged = lambda array, other: F.transform(
        array, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(other).alias("other"), s.alias("span"))
    )

    def check(mixed: Column) -> Column:
        # How far the others before reach, and how far from the end of all the next of them starts.
        before = _running(F.transform(mixed, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest)
        after = _running(F.transform(F.reverse(mixed), lambda s: F.when(s["other"], far - s["start"]).otherwise(0)), F.greatest)
        parts = F.arrays_zip(mixed.alias("item"), before.alias("before"), F.reverse(after).alias("after"))
        free = lambda p: ~p["item"]["other"] & (p["before"] <= p["item"]["start"]) & (far - p["after"] >= p["item"]["end"])
        return F.transform(F.filter(parts, free), lambda p: p["item"]["span"])

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _let(F.array_sort(F.concat(tagged(spans, False), tagged(others, True))), check)).otherwise(spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit: every second digit from the right counts double."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - at, F.lit(1)).cast("int") * (at % 2 + 1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(span: Column) -> Column:
    value = span["value"]
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(span["kind"] == "card", F.char_length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value)))
        .when(span["kind"] == "phone", F.char_length(_digits(value)).between(8, 15))
        .otherwise(True)
    )


def format_spans(text: Column) -> Column:
    """All valid matches of :data:`FORMATS`, by kind as listed there, then by place."""
    found = []
    for kind, pattern in FORMATS.items():
        possible = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9][0-9.\x20-]{6}")
        found.append(F.when(possible, _matches(text, pattern, kind)).otherwise(F.array().cast(f"array<{_SPAN}>")))
    return F.filter(F.concat(*found), _is_valid)


def learn_cues(candidates: DataFrame, word_counts: DataFrame, rounds: int, least_values: int, least_score: float) -> DataFrame:
    """Score the words that stand before identifiers; returns the trusted ones as ``cue``.

    ``candidates`` has ``cue``, ``value`` and ``known``; ``word_counts`` has ``cue`` and
    ``n``, how often the word occurs at all. Scores run back and forth over the graph of
    cues and values: a cue scores the share of its occurrences that stand before a trusted
    value, and a value is trusted as far as its best cue, or fully if its format is known. A
    trusted cue also has ``least_values`` different known values.
    """
    edges = (
        candidates.where("cue != ''")
        .groupBy("cue", "value")
        .agg(F.count("*").alias("times"), F.max("known").alias("known"))
        .join(word_counts, "cue")
        .checkpoint()
    )
    trust = edges.withColumn("trust", F.col("known").cast("double"))
    for _ in range(rounds):
        cues = trust.groupBy("cue").agg(
            (F.sum(F.col("times") * F.col("trust")) / F.max("n")).alias("score"), F.sum("known").alias("known_values")
        )
        scored = edges.join(cues, "cue")
        values = scored.groupBy("value").agg(F.max(F.when(F.col("known") == 1, 1.0).otherwise(F.col("score"))).alias("trust"))
        trust = edges.join(values, "value").checkpoint()
    return cues.where((F.col("known_values") >= least_values) & (F.col("score") >= least_score)).select("cue")


def personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    least_values: int = 5,
    least_score: float = 0.5,
) -> DataFrame:
    """Find personal data in every text: known formats first, then what stands in their place.

    Returns ``id_column``, ``base`` (spans of the known formats) and ``learned`` (further
    identifiers after a word that mostly comes before known ones), one row for each distinct
    id; spans are structs of kind, start, end (code points, end exclusive), value and cue.
    Rows that share an id give one row with the spans of one of them; null texts are empty.

    The formats' matches are the seeds, and so are strings that look random, such as keys; the
    latter are only returned after a trusted word. The word before a match, with the signs
    between them, is its cue; cues and values form a graph whose scores spread in ``rounds``
    rounds (see :func:`learn_cues`).
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shaped = F.when(F.col("text").rlike("[0-9]"), _matches(F.col("text"), IDENTIFIER, LEARNED)).otherwise(
        F.array().cast(f"array<{_SPAN}>")
    )
    scanned = texts.select("id", format_spans(F.col("text")).alias("base"), shaped.alias("shaped")).checkpoint()

    known = scanned.select("id", F.explode("base").alias("span")).select("id", "span.*", F.lit(1).alias("known"))
    unknown = (
        scanned.select("id", F.explode(_apart(F.col("shaped"), F.col("base"))).alias("span"))
        .select("id", "span.*", F.col("span.value").rlike(RANDOM).cast("int").alias("known"))
        .where("cue != ''")
    )
    candidates = known.unionByName(unknown)
    word_counts = texts.select(F.explode(_words(_joined_signs(F.col("text")))).alias("cue")).groupBy("cue").agg(F.count("*").alias("n"))
    cues = learn_cues(candidates, word_counts, rounds, least_values, least_score)
    span = F.struct("kind", "start", "end", "value", "cue")
    learned = unknown.join(cues, "cue").groupBy("id").agg(F.array_sort(F.collect_set(span)).alias("learned"))
    one = scanned.groupBy("id").agg(F.max_by("base", F.size("base")).alias("base"))
    return (
        one.join(learned, "id", "left")
        .withColumn("learned", F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")))
        .withColumnRenamed("id", id_column)
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace every span by its kind in square brackets; overlapping spans give one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def block(marks: Column) -> Column:
        """The text from the end of the mark before these up to the last of them, with marks in place."""
        first, last = F.element_at(marks, 1)["after"], F.element_at(marks, -1)["start"]
        gap = lambda part, m: F.substr(part, m["after"] - first + 1, m["start"] - m["after"])
        marked = lambda part: F.transform(marks, lambda m: F.concat(gap(part, m), F.lit("["), F.upper(m["kind"]), F.lit("]")))
        return _let(F.substr(text, first + 1, last - first), lambda part: F.array_join(marked(part), ""))

    def in_blocks(marks: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(marks), F.lit(BLOCK)), lambda at: at < F.size(marks))
        return F.array_join(F.transform(starts, lambda at: _let(F.slice(marks, at + 1, BLOCK), block)), "")

    def marked(sorted_spans: Column) -> Column:
        reached = _running(F.transform(sorted_spans, lambda s: s["end"]), F.greatest)
        parts = F.arrays_zip(sorted_spans.alias("span"), F.concat(F.array(F.lit(0)), reached).alias("after"))
        marks = F.transform(parts, lambda p: F.struct(p["span"]["start"].alias("start"), p["after"].alias("after"), p["span"]["kind"].alias("kind")))
        fresh = F.filter(marks, lambda m: m["start"] >= m["after"])
        return F.concat(_let(fresh, in_blocks), F.substr(text, F.array_max(F.transform(sorted_spans, lambda s: s["end"])) + 1))

    return F.when(F.size(spans) > 0, _let(ordered, marked)).otherwise(text)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by marks such as ``[EMAIL]``; all rows and columns stay.

    What is found belongs to a text, not to an id, so ids may be null or repeated. Null and
    empty texts stay as they are.
    """
    digest = lambda text: F.sha2(text, 256)
    found = personal_data(documents.select(digest("text").alias("digest"), "text"), "digest")
    found = found.select("digest", F.concat("base", "learned").alias("spans")).where("size(spans) > 0")
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(found, digest(F.col("row.text")) == F.col("digest"), "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("spans")))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
