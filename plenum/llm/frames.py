"""Helpers to run batch functions over a text column and to keep intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.workdir import shared_dir

#: Characters of text that a Python worker handles at once. It bounds memory, not results.
SLICE_CHARS = 1_000_000


def slices(texts: list, size: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``size`` characters, one text at least."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > size:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(documents: DataFrame, make: Callable[[], Callable[[list], dict]], fields: str,
              id_col: str = "doc_id", text_col: str = "text", binary: bool = False) -> DataFrame:
    """One output row per input row: the id and the ``fields`` that a batch function finds in the text.

    ``make`` runs once per task and returns a function from a list of texts
    (bytes if ``binary``; a null is empty) to a dict of equally long columns.
    """
    id_type = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        function = make()
        empty = b"" if binary else ""
        for batch in batches:
            ids, texts = batch.iloc[:, 0], [t or empty for t in batch.iloc[:, 1]]
            for part in slices(texts):
                yield pd.DataFrame({id_col: ids.iloc[part].reset_index(drop=True), **function(texts[part])})

    text = F.col(text_col).cast("binary") if binary else F.col(text_col)
    # Ids travel as text: pandas would turn whole numbers into fractions where one is missing.
    found = documents.select(F.col(id_col).cast("string"), text.alias("text_")).mapInPandas(
        run, f"`{id_col}` string, {fields}")
    return found.withColumn(id_col, F.col(id_col).cast(id_type))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    Later steps then read finished files: nothing is computed twice, and a
    lost executor takes no intermediate result with it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/plenum/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")
