"""Strict JSON checks for landed lines, as column expressions.

A line is parsed once with ``from_json`` under a schema that picks the eight
tweet keys as ``VARIANT`` values. The parser tokenizes the whole line (so
cut-off or malformed lines are caught) but materializes only the picked keys,
and ``schema_of_variant`` then tells the JSON type of each picked value without
any cast: ``BIGINT`` for an integer literal within 64 bits, ``DECIMAL``/``DOUBLE``
for fractions, exponents or larger integers, ``STRING`` for quoted text,
``ARRAY<...>`` for arrays and ``VOID`` for JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.schemas import TWEET_KEYS

# Name of the field that receives the raw text of a line the parser rejects.
# Chosen so that no real tweet key can collide with it.
CORRUPT_FIELD = "__plenum_unparsed_line__"

# Strict JSON: no single quotes, NaN/Infinity, leading zeros, unquoted names,
# unknown escapes or raw control characters.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# Counters some jobs read beside the eight tweet keys.
COUNTER_KEYS = ("replies_count", "retweets_count", "likes_count")


# Key of the mark that is put behind a line to see whether the line ends where its value does.
END_FIELD = "__plenum_end__"


def picked_names(extra_keys: tuple[str, ...] = ()) -> list[str]:
    """The tweet keys and ``extra_keys``, each once."""
    return [*TWEET_KEYS, *(k for k in extra_keys if k not in TWEET_KEYS)]


INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
STRING_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>")

BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
OBJECT = "object"


def is_blank(value: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return value.rlike(r"^\s*$")


def _elements(value: Column, mark: str, element_type: str) -> Column:
    """The line and an end mark, parsed as the elements of one array.

    The parser stops behind the first complete value and would accept any text
    that follows. With the mark behind it, a sound line gives two elements.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(f",{mark}]")), f"array<{element_type}>", STRICT_JSON_OPTIONS)


def pick_keys(value: Column, extra_keys: tuple[str, ...] = ()) -> Column:
    """One-element array: a struct of the picked keys as VARIANT, plus the unparsed-line field."""
    names = picked_names(extra_keys)
    fields = ", ".join(f"`{k}`: VARIANT" for k in names)

    def picked(elements: Column) -> Column:
        line, end = F.get(elements, F.lit(0)), F.get(elements, F.lit(1))
        sound = (F.size(elements) == 2) & line.isNotNull() & (end[END_FIELD] == 1)
        return F.struct(*[line[k].alias(k) for k in names],
                        F.when(~F.coalesce(sound, F.lit(False)), value).alias(CORRUPT_FIELD))

    mark = f'{{"{END_FIELD}":1}}'
    # The transform names the parsed array, so that it is parsed once for all its uses.
    return F.transform(F.array(_elements(value, mark, f"struct<{fields}, `{END_FIELD}`: INT>")), picked)


def with_picked(lines: DataFrame, name: str = "_picked", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` plus column ``name`` holding :func:`pick_keys` of ``value``.

    The parse is produced by a generator (a one-element explode) rather than a
    projection. The optimizer inlines projected expressions into every filter
    and column that uses them, which would parse each line once per use; a
    generator's output is a real column, so each line is parsed exactly once.
    """
    return lines.select("*", F.explode(pick_keys(F.col("value"), extra_keys)).alias(name))


def json_kind(value: Column, picked: Column) -> Column:
    """Classify a line as ``blank``, ``not_json``, ``not_object`` or ``object``.

    ``picked`` is the element of :func:`pick_keys` of the same line. Only lines the object
    parser refused are parsed a second time, to tell a valid non-object
    (array, scalar, null) from broken text.
    """
    elements = _elements(value, "1", "string")
    valid = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == "1")
    return (
        F.when(is_blank(value), F.lit(BLANK))
        .when(picked[CORRUPT_FIELD].isNull(), F.lit(OBJECT))
        .when(valid, F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )


def json_type(v: Column) -> Column:
    """JSON type name of a picked VARIANT value; NULL when the key is absent."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """True when the key is present with a non-null value."""
    return F.coalesce(json_type(v), F.lit("VOID")) != F.lit("VOID")


def expected_types(key: str) -> tuple[str, ...]:
    """JSON type names a present, non-null value of ``key`` may have."""
    if key in ("id", "user_id"):
        return INTEGER_TYPES
    if key == "hashtags":
        return STRING_ARRAY_TYPES
    return ("STRING",)


def has_bad_type(picked: Column) -> Column:
    """True when any present, non-null picked key has the wrong JSON type.

    Each key's type name is computed once: absent (NULL) and JSON null
    (``VOID``) pass, as do the expected types.
    """
    cond = F.lit(False)
    for key in TWEET_KEYS:
        allowed = F.coalesce(json_type(picked[key]), F.lit("VOID")).isin("VOID", *expected_types(key))
        cond = cond | ~allowed
    return cond


def integer_value(v: Column) -> Column:
    """64-bit value of a picked VARIANT holding an integer literal, else NULL."""
    return F.when(json_type(v).isin(*INTEGER_TYPES), variant_value(v, "bigint"))


def variant_value(v: Column, sql_type: str) -> Column:
    """Typed value of a picked VARIANT; NULL for an absent or null key."""
    return F.try_variant_get(v, "$", sql_type)
