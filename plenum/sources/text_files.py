"""Large text files as numbered lines, read in splits, and tables written as text files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Files that are written side by side.
FILES_AT_ONCE = 12


def read_numbered_lines(spark: SparkSession, path: str, work_dir: str, line_sep: str | None = None) -> DataFrame:
    """Every line of the text files at ``path``: file_name, line_no from 1, landed_at and value.

    Files are read in splits of any number and written once, as found, to
    ``work_dir`` (new). The line counts of a file's earlier splits then number
    its later ones, so no file has to fit a task. Lines end at ``line_sep``, by
    default at a line feed, a carriage return or both; a last line end adds no
    empty line. landed_at is the file's modification time.
    """
    found = F.col("_metadata")
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    # Lines of a split follow each other in one task, so their ids do too.
    (reader.text(path).select(found["file_path"].alias("file_name"), found["file_block_start"].alias("split"),
                              found["file_modification_time"].alias("landed_at"), "value",
                              F.monotonically_increasing_id().alias("at"))
     .write.mode("errorifexists").parquet(f"{work_dir}/lines"))
    lines = spark.read.parquet(f"{work_dir}/lines")
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("split")) - F.col("n")
    (splits.select("file_name", "split", (before - F.col("first") + 1).alias("shift"))
     .write.mode("errorifexists").parquet(f"{work_dir}/splits"))
    shifts = spark.read.parquet(f"{work_dir}/splits")
    return lines.join(shifts, ["file_name", "split"]).select(
        "file_name", (F.col("at") + F.col("shift")).alias("line_no"), "landed_at", "value")


def write_one_file_per_group(lines: DataFrame, group: Column, order: list[str], out_dir: str, work_dir: str) -> None:
    """Write ``value`` of all rows as text, one file for each ``group`` (a string) below ``<out_dir>/group=<group>``.

    Many tasks sort the rows and write them to ``work_dir`` (new), each a range
    of the whole order. One task per file then copies its ranges one after the
    other and holds none of them in memory. Files are written side by side.
    """
    spark = lines.sparkSession
    (lines.select(group.alias("group"), *order, "value").repartitionByRange("group", *order).sortWithinPartitions("group", *order)
     .select("group", F.spark_partition_id().alias("range"), "value").write.mode("errorifexists").parquet(work_dir))
    schema = "group string, range int, value string"
    ranges: dict[str | None, list[str]] = {}
    for row in sorted(spark.read.schema(schema).parquet(work_dir).select(
            "range", "group", F.col("_metadata.file_name").alias("file")).distinct().collect(), key=lambda r: r["range"]):
        ranges.setdefault(row["group"], []).append(row["file"])

    def write(name: str | None) -> None:
        parts = [spark.read.schema(schema).parquet(f"{work_dir}/{file}").where(F.col("group").eqNullSafe(F.lit(name))).select("value")
                 for file in ranges[name]]
        folder = "__HIVE_DEFAULT_PARTITION__" if name is None else name
        reduce(DataFrame.unionAll, parts).coalesce(1).write.mode("errorifexists").option("maxRecordsPerFile", 0).text(
            f"{out_dir}/group={folder}")

    if not ranges:
        lines.select("value").limit(0).write.mode("errorifexists").text(out_dir)
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        list(pool.map(write, ranges))
