"""Text jobs over open tickets: each cleaning step on its own, and audits of the cleaner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.functions.text import clean, normalize, raw_tokens, remove_stopwords
from deskroute.plans import inputs
from deskroute.sources.tables import load_stopwords, read_table

# Reference SQL (DuckDB) for text_remove_stopwords: split at single spaces after
# dropping trailing ones, drop exact stop-list matches, rejoin in order.
STOPWORD_REMOVAL_SQL = """
WITH pieces AS (
  SELECT id,
         unnest(string_split(rtrim(coalesce(description, ''), ' '), ' ')) AS piece,
         generate_subscripts(string_split(rtrim(coalesce(description, ''), ' '), ' '), 1) AS pos
  FROM open_ticket)
SELECT t.id, coalesce(string_agg(p.piece, ' ' ORDER BY p.pos), '') AS stripped
FROM open_ticket t
LEFT JOIN pieces p
  ON p.id = t.id AND p.piece NOT IN (SELECT word FROM stopword WHERE word IS NOT NULL)
GROUP BY t.id
"""


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, normalized): each open ticket's description after the eight fixed steps."""
    t = inputs.open_tickets(spark, tables_dir)
    return t.select("id", normalize("description").alias("normalized"))


def text_remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, stripped): raw descriptions with exact stop-word pieces removed."""
    words = inputs.stopwords(spark, tables_dir)
    t = inputs.open_tickets(spark, tables_dir)
    return t.select("id", remove_stopwords("description", words).alias("stripped"))


def text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, cleaned): normalised descriptions without stop words, as routing sees them."""
    words = inputs.stopwords(spark, tables_dir)
    t = inputs.open_tickets(spark, tables_dir)
    return t.select("id", clean("description", words).alias("cleaned"))


def ticket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, description, assignee): the two-field summary routing scores, nulls as ""."""
    words = inputs.stopwords(spark, tables_dir)
    t = inputs.open_tickets(spark, tables_dir)
    return t.select(
        "id",
        clean("description", words).alias("description"),
        F.coalesce(F.col("assignee"), F.lit("")).alias("assignee"),
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, words): raw descriptions lower-cased and split at each whitespace character."""
    t = inputs.open_tickets(spark, tables_dir)
    return t.select("id", raw_tokens("description").alias("words"))


def empty_description_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets whose description cleans to "", with the reason.

    ``null``: no description; ``empty``: "" or only white space; ``stopwords``:
    normalisation leaves words but all are stop words; ``no_letters``: normalisation
    leaves nothing (digits, punctuation, single letters).
    """
    words = inputs.stopwords(spark, tables_dir)
    t = inputs.open_tickets(spark, tables_dir)
    reason = (
        F.when(F.col("description").isNull(), "null")
        .when(F.col("description").rlike(r"(?U)^\s*$"), "empty")
        .when(normalize("description") != "", "stopwords")
        .otherwise("no_letters")
    )
    return t.where(clean("description", words) == "").select("id", "description", reason.alias("reason"))


def stopword_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct stop-list entry: copies, whether it can match, and its corpus hits.

    Each labelled description is normalised and split once; inside the row its words are
    narrowed to stop-list hits (a hash-set test), and one explode emits a token mark per
    hit and a row mark per distinct hit. A single partial aggregation then yields both
    counts per word, so only stop words, never the corpus vocabulary, are shuffled.
    """
    stop = read_table(spark, tables_dir, "stopword").where(F.col("word").isNotNull())
    entries = stop.groupBy("word").agg(F.count(F.lit(1)).alias("copies"))
    listed = load_stopwords(stop)
    labeled = inputs.labeled(spark, tables_dir)
    hits = F.filter(F.split(normalize("description"), " ", -1), lambda w: w.isin(listed))
    marks = F.concat(
        F.transform(hits, lambda w: F.struct(w.alias("word"), F.lit(1).alias("tok"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct(hits), lambda w: F.struct(w.alias("word"), F.lit(0).alias("tok"), F.lit(1).alias("row"))),
    )
    counts = (
        labeled.select(F.inline(marks))
        .groupBy("word")
        .agg(F.sum("tok").alias("tokens_removed"), F.sum("row").alias("rows_with"))
    )
    can_match = F.col("word").rlike(r"^[a-z]+\z")
    return entries.join(counts, "word", "left").select(
        "word",
        "copies",
        can_match.alias("can_match"),
        F.when(can_match, F.coalesce("tokens_removed", F.lit(0))).otherwise(0).cast("bigint").alias("tokens_removed"),
        F.when(can_match, F.coalesce("rows_with", F.lit(0))).otherwise(0).cast("bigint").alias("rows_with"),
    )
