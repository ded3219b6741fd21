"""Jobs over the tables of a text corpus, each a function of (spark, tables_dir).

A tables folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
Every job reads whole tables and returns one row for each row of its main table; long
results are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm import bpe, collocations, decontamination, html_text, language, minhash, pii, repeated_text, simhash, toxicity


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _remainder(divisor: int) -> Column:
    """Deals documents to learning and held-out parts by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def fit_languages(documents: DataFrame) -> language.LanguageModel:
    """Learn languages from all documents but a held-out quarter."""
    return language.fit_language_model(documents.where(_remainder(4) != 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those not learned from."""
    documents = read(spark, tables_dir, "documents")
    found = language.language_column(fit_languages(documents), F.col("text"))
    return documents.select("doc_id", (_remainder(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(read(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which."""
    found = decontamination.benchmark_overlap(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels weren't learned."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    learned = documents.where(_remainder(5) != 0).select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    score = toxicity.toxicity_column(toxicity.fit_toxicity_model(learned), F.col("text"))
    return documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document, counted by format, with the places of all spans."""
    found = pii.personal_data(read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.FORMATS),
        F.sha2(pii.spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        pii.spans_text(F.concat("base", "learned")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = html_text.main_text(read(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once each passage of 200 bytes that recurs is removed."""
    cut = repeated_text.remove_repeated_text(read(spark, tables_dir, "documents"), length=200)
    spans = F.col("removed")
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 5-word shingles; ``kept`` marks one of each group."""
    found = minhash.near_copies(read(spark, tables_dir, "documents"), words=5, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that exceed chance most, among those with 100 occurrences."""
    found = collocations.collocations(read(spark, tables_dir, "documents"), longest=5, least=100, top=2000)
    return found.select(
        "lang",
        "rank",
        "phrase",
        F.col("count").alias("a"),
        F.col("first_count").alias("l"),
        F.col("rest_count").alias("r"),
        F.col("words").alias("n"),
        F.col("score").cast("long").alias("score"),
    )
