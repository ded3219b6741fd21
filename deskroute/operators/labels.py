"""Mapping between assignee strings and the class numbers models use."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame


def decode_predictions(predictions: DataFrame, labels: list[str], column: str = "prediction",
                       output: str = "prediction_label") -> DataFrame:
    """Add ``output``, the assignee whose class number equals ``column``."""
    return IndexToString(inputCol=column, outputCol=output, labels=labels).transform(predictions)
