"""Ticket text cleaning as Spark SQL expressions.

Cleaning runs inside the JVM as one composed expression per row: ``lower``, literal
``replace`` and ``regexp_replace`` calls, then a ``filter`` over the split words whose
stop-word test Catalyst turns into a hash-set lookup (``INSET``). The expressions are
built as SQL text so the same cleaner can live inside a saved MLlib model
(``SQLTransformer``) and be used as a ``Column`` anywhere else.

Normalisation steps, in order:

1. lower-case (full Unicode case mapping, so ``İ`` becomes ``i`` plus U+0307);
2. each double quote becomes a space;
3. each literal ``<br />`` becomes a space;
4. each code point other than ASCII letters, ASCII digits and space becomes a space;
5. each digit becomes a space;
6. one left-to-right, non-overlapping pass turns "space, letter, space" into a space;
7. runs of spaces become one space;
8. leading and trailing spaces are removed.

Steps 4 and 5 are applied as a single pattern (anything but ``a-z`` and space), which
gives the same text because step 4 leaves only letters, digits and spaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_sql(text: str) -> str:
    """SQL for steps 1-8 applied to the SQL expression ``text`` (null counts as "")."""
    s = f"lower(coalesce({text}, ''))"
    s = f"replace({s}, '\"', ' ')"
    s = f"replace({s}, '<br />', ' ')"
    s = f"regexp_replace({s}, '[^a-z ]', ' ')"
    s = f"regexp_replace({s}, ' [a-z] ', ' ')"
    s = f"regexp_replace({s}, ' +', ' ')"
    return f"trim({s})"


def _stop_test(var: str, stopwords: Iterable[str]) -> str | None:
    words = sorted(set(stopwords))
    if not words:
        return None
    return f"{var} IN ({', '.join(sql_literal(w) for w in words)})"


def remove_stopwords_sql(text: str, stopwords: Iterable[str]) -> str:
    """SQL that drops stop words from ``text`` split at single spaces.

    Pieces are compared exactly. Consecutive spaces give empty pieces, a leading space
    a leading empty piece, and trailing empty pieces are dropped (``rtrim`` before
    ``split``), so ``"a b  "`` keeps ``a`` and ``b`` only. Order and repeats are kept.
    """
    pieces = f"split(rtrim(coalesce({text}, '')), ' ', -1)"
    test = _stop_test("w__", stopwords)
    if test is None:
        return f"array_join({pieces}, ' ')"
    return f"array_join(filter({pieces}, w__ -> NOT ({test})), ' ')"


def clean_sql(text: str, stopwords: Iterable[str]) -> str:
    """SQL for the routing cleaner: normalise, then remove stop words."""
    return remove_stopwords_sql(normalize_sql(text), stopwords)


def clean_tokens_sql(text: str, stopwords: Iterable[str]) -> str:
    """SQL for the feature tokens of cleaned text: its words; "" gives one empty token."""
    return f"split({clean_sql(text, stopwords)}, ' ', -1)"


def normalize(col: str) -> Column:
    """Column version of :func:`normalize_sql`."""
    return _with_input(col, normalize_sql)


def remove_stopwords(col: str, stopwords: Iterable[str]) -> Column:
    """Column version of :func:`remove_stopwords_sql`."""
    words = list(stopwords)
    return _with_input(col, lambda t: remove_stopwords_sql(t, words))


def clean(col: str, stopwords: Iterable[str]) -> Column:
    """Column version of :func:`clean_sql`."""
    words = list(stopwords)
    return _with_input(col, lambda t: clean_sql(t, words))


def clean_tokens(col: str, stopwords: Iterable[str]) -> Column:
    """Column version of :func:`clean_tokens_sql`."""
    words = list(stopwords)
    return _with_input(col, lambda t: clean_tokens_sql(t, words))


def raw_tokens(col: str | Column) -> Column:
    """Tokens of raw text as the feature stage splits it.

    Lower-cases (full Unicode mapping) and splits at each of space, tab, newline,
    carriage return, form feed and vertical tab; each separator ends a token, a
    leading separator gives a leading empty token, trailing empty tokens are dropped,
    and text without separators is one token ("" gives [""]).
    """
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    # Dropping trailing separators first reproduces "trailing empty tokens are removed";
    # a text made only of separators then becomes "" and must give no token at all.
    body = F.regexp_replace(c, "[ \\t\\n\\x0B\\f\\r]+$", "")
    parts = F.split(body, "[ \\t\\n\\x0B\\f\\r]", -1)
    only_separators = (F.length(c) > 0) & (F.length(body) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(parts)


def _with_input(col: str, build) -> Column:
    if not isinstance(col, str):
        raise TypeError("pass the text column by name")
    return F.expr(build(f"`{col}`"))
