"""Turn raw documents into a clean, tokenized training corpus.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept; ``folder`` holds further tables, such as the benchmark. Each row is a
document of its own, also where its id is missing or repeated. Empty tables
pass through every stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm import bpe, decontamination, pii, quality_rules, simhash
from plenum.llm.frames import keep, load


#: Words of a benchmark passage from which it drops a document; shorter ones stand in many texts by chance.
LEAST_PASSAGE_WORDS = 3
#: Column with a key of each row, by which the stages tell documents apart.
ROW = "row_"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written once so that every later read sees the same keys."""
    return keep(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")


def _by_row(stage: Stage) -> Stage:
    """Let ``stage`` rely on row keys: documents that come without them get them for this stage only."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if ROW in docs.columns:
            return stage(spark, docs, folder)
        return stage(spark, _with_row_keys(docs), folder).drop(ROW)

    return run_stage


@_by_row
def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.join(quality_rules.judged(docs, ROW).where("kept").select(ROW), ROW, "left_semi")


@_by_row
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has an id."""
    groups = simhash.near_duplicates(docs, ROW).join(docs.select(ROW, "doc_id"), ROW)
    order = F.struct(F.isnull("doc_id"), "doc_id", ROW)
    return docs.join(groups.groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW)).select(ROW), ROW, "left_semi")


@_by_row
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, unless the item is only a word or two."""
    found = decontamination.contaminated(docs, load(spark, folder, "benchmark"), ROW)
    return docs.join(found.where(F.col("n_words") >= LEAST_PASSAGE_WORDS).select(ROW), ROW, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kinds."""
    return pii.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number and a digest of the text that they decode to."""
    encoded = bpe.encode_and_decode(docs, bpe.word_tokenizer_path())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written before the next one reads it."""
    docs = _with_row_keys(load(spark, folder, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
