"""Load the library's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plenum import schemas

_SCHEMAS = {
    "tweet_lines": schemas.TWEET_LINES,
    "wiki_pages": schemas.WIKI_PAGES,
    "keyed_pairs": schemas.KEYED_PAIRS,
    "divisors": schemas.DIVISORS,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema.

    Known tables are read with the schema from :mod:`plenum.schemas`, so the
    scan never infers types and column pruning reaches the Parquet reader.
    """
    schema = schema or _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
