"""Loading the standard tables of a ticket desk from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskroute.operators.corpus import training_rows
from deskroute.sources.tables import read_stopwords, scan_tickets, table_path


def labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus ``labeled_ticket`` with its declared schema."""
    return scan_tickets(spark, table_path(tables_dir, "labeled_ticket"))


def open_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets awaiting an owner, ``open_ticket``."""
    return scan_tickets(spark, table_path(tables_dir, "open_ticket"))


def stopwords(spark: SparkSession, tables_dir: str) -> list[str]:
    return read_stopwords(spark, tables_dir)


def training(spark: SparkSession, tables_dir: str, *, clean_text: bool = True) -> DataFrame:
    """Training rows of ``labeled_ticket`` with their feature tokens."""
    return training_rows(labeled(spark, tables_dir), stopwords(spark, tables_dir), clean_text=clean_text)


__all__ = ["labeled", "open_tickets", "stopwords", "training"]
