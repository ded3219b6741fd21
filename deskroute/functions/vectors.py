"""Column helpers for MLlib vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(col: str, index_name: str = "bucket", value_name: str = "value") -> Column:
    """Non-zero entries of a vector column as ``array<struct<index, value>>``.

    The entries are read from the vector's storage struct, so a 10,000-wide sparse vector
    with a few dozen entries is never expanded to its full width.
    """
    v = F.unwrap_udt(F.col(col))
    indices = F.when(v["type"] == 0, v["indices"]).otherwise(
        F.sequence(F.lit(0), v["size"] - 1)
    )
    return F.arrays_zip(indices.alias(index_name), v["values"].alias(value_name))


def element(col: str, index: Column) -> Column:
    """Element ``index`` (0-based) of a vector column."""
    return F.element_at(vector_to_array(F.col(col)), index.cast("int") + 1)


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col))
