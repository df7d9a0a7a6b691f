"""Write any table as JSON Lines and load it back under declared columns, strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenum.functions import jsonline as J

#: Times are written in UTC with their offset and microseconds, and nulls are written out.
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_json_lines(rows: DataFrame, out_dir: str) -> None:
    """Write each row as one JSON object per line into text files in ``out_dir``, which must not exist yet."""
    json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), JSON_OPTIONS)
    rows.select(json.alias("value")).write.mode("errorifexists").text(out_dir)


def _with_open_strings(kind: T.DataType) -> T.DataType:
    """``kind`` with each string as a VARIANT: the parser would turn any value into a string."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_open_strings(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _with_open_strings(kind.valueType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_open_strings(f.dataType)) for f in kind])
    return kind


def _checked(value: Column, kind: T.DataType, name: str) -> Column:
    """A parsed value with its strings; raises where one is no string in the file."""
    if isinstance(kind, T.StringType):
        sound = F.coalesce(J.json_type(value), F.lit("VOID")).isin("STRING", "VOID")
        return F.when(sound, J.variant_value(value, "string")).otherwise(F.raise_error(f"{name} is not a string").cast("string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _checked(x, kind.elementType, name))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: _checked(x, kind.valueType, name))
    if isinstance(kind, T.StructType):
        fields = [_checked(value[f.name], f.dataType, f"{name}.{f.name}").alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def load_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows of JSON Lines files under ``schema``.

    Keys that it doesn't name are ignored, absent ones are NULL. The load fails
    if any line is not one JSON object, or holds a value of another type than
    declared, at any depth.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    mark = f'{{"{J.END_FIELD}":1}}'  # shows that a line ends where its object does
    line_type = T.StructType([*_with_open_strings(schema).fields, T.StructField(J.END_FIELD, T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit(f",{mark}]")), T.ArrayType(line_type),
                         J.STRICT_JSON_OPTIONS | JSON_OPTIONS | {"mode": "FAILFAST"})

    def only(elements: Column) -> Column:
        row, end = F.get(elements, F.lit(0)), F.get(elements, F.lit(1))
        sound = (F.size(elements) == 2) & row.isNotNull() & (end[J.END_FIELD] == 1)
        return F.when(F.coalesce(sound, F.lit(False)), row).otherwise(
            F.raise_error(F.lit("a line is not one JSON object")).cast(line_type))

    # The generator makes the parsed line a real column, so that it is parsed once for all its uses.
    rows = spark.read.text(path).select(F.explode(F.transform(F.array(parsed), only)).alias("row"))
    return rows.select(*[_checked(F.col("row")[f.name], f.dataType, f.name).alias(f.name) for f in schema])
