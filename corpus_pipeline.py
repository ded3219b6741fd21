"""Turn raw documents into token ids for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, tables_dir); its
result is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm import bpe, decontamination, language, pii, simhash
from deskroute.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; fill in ``lang`` where it is missing.

    If no document tells its language, there is nothing to learn from: all with a letter stay as they are.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language.language_column(model, F.col("text"))["language"])
    kept = found.where(F.col("_language") != language.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in 2 bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by marks such as ``[EMAIL]``."""
    return pii.redact_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), path)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data redaction", redact_personal_data),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, keeping each result in the shared folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
