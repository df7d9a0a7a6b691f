"""Tweet ingest: landed JSON lines to typed tweets and a rejects table.

All checks are JVM-side expressions over one strict parse per line, so ingest
is a single narrow stage: no shuffle, no Python, and its cost grows linearly
with the number of lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum import schemas
from plenum.functions import jsonline as J
from plenum.functions.timefmt import fixed_offset_instant, utc_day

# Reject reasons, in the order they are tested.
REASONS = ("blank", "not_json", "not_object", "missing_user_id", "bad_type")

_PICKED = "_picked"
_KIND = "_kind"


def _with_pick(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return (J.with_picked(lines, _PICKED, extra_keys)
            .withColumn(_KIND, J.json_kind(F.col("value"), F.col(_PICKED))))


def reject_reason(kind: Column, picked: Column) -> Column:
    """First reject reason of a line, NULL when the line is accepted."""
    return (
        F.when(kind != F.lit(J.OBJECT), kind)
        .when(~J.is_present(picked["user_id"]), F.lit("missing_user_id"))
        .when(J.has_bad_type(picked), F.lit("bad_type"))
    )


def typed_tweet_columns(picked: Column, defaults: Mapping[str, object] | None = None,
                        fallback_time: Column | None = None) -> list[Column]:
    """The typed tweet columns (without file_name, line_no) of an accepted line.

    ``defaults`` gives values for absent or null keys, by JSON key; keys that it
    does not name keep the default of :data:`plenum.schemas.DEFAULTS`.
    ``fallback_time`` stands in where created_at, or its default, names no instant.
    """
    wrong = set(defaults or {}) - set(schemas.DEFAULTS)
    if wrong:
        raise ValueError(f"no default can be set for {sorted(wrong)}")
    values = schemas.DEFAULTS | dict(defaults or {})

    def text(key: str) -> Column:
        return F.coalesce(J.variant_value(picked[key], "string"), F.lit(values[key]))

    created_at = fixed_offset_instant(text("created_at"))
    tags = F.array(*[F.lit(t) for t in values["hashtags"]]).cast("array<string>")
    return [
        F.coalesce(J.variant_value(picked["id"], "bigint"), F.lit(values["id"]).cast("bigint")).alias("tweet_id"),
        (created_at if fallback_time is None else F.coalesce(created_at, fallback_time)).alias("created_at"),
        J.variant_value(picked["user_id"], "bigint").alias("user_id"),
        text("username").alias("user_name"),
        text("name").alias("name"),
        text("tweet").alias("text"),
        F.coalesce(J.variant_value(picked["hashtags"], "array<string>"), tags).alias("hashtags"),
        text("partei").alias("party"),
    ]


def classify_tweet_lines(lines: DataFrame, keep: tuple[str, ...] = (), counters: tuple[str, ...] = (),
                         defaults: Mapping[str, object] | None = None, fallback_time: Column | None = None,
                         mentions: bool = False) -> DataFrame:
    """Every line with its reject ``reason`` (NULL if accepted) and typed columns.

    Columns: file_name, line_no, the ``keep`` columns, reason, value, the
    typed tweet columns (meaningful only where reason is NULL), ``id_present``
    (whether the id key held a value rather than taking the default) and one
    BIGINT column per name in ``counters`` (NULL unless an integer). Both
    outputs of ingest are filters of this one frame. ``defaults`` and
    ``fallback_time`` (see :func:`typed_tweet_columns`) never change which
    lines are accepted. ``mentions`` adds the mentioned handles (see
    :func:`mentioned_handles`).
    """
    df = _with_pick(lines, (*counters, "mentions") if mentions else counters)
    picked = F.col(_PICKED)
    return df.select(
        "file_name", "line_no", *keep,
        reject_reason(F.col(_KIND), picked).alias("reason"),
        "value",
        *typed_tweet_columns(picked, defaults, fallback_time),
        J.is_present(picked["id"]).alias("id_present"),
        *[J.integer_value(picked[c]).alias(c) for c in counters],
        *[mentioned_handles(picked).alias("mentions")] * mentions,
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Typed tweet rows of a classified frame."""
    return classified.where(F.col("reason").isNull()).select(*schemas.TWEET_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Reject rows (file_name, line_no, reason, value) of a classified frame."""
    return classified.where(F.col("reason").isNotNull()).select(*schemas.REJECT_COLUMNS)


def refused_files(classified: DataFrame) -> DataFrame:
    """Files with a rejected line: file_name, n_lines, and line_no and reason of the first such line."""
    bad = F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))
    return (classified.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.min(bad).alias("first"))
            .where(F.col("first").isNotNull()).select("file_name", "n_lines", "first.*"))


def mentioned_handles(picked: Column) -> Column:
    """The handles that a line mentions. Elements that are not strings are skipped; NULL if mentions are no array."""
    strings = F.filter(J.variant_value(picked["mentions"], "array<variant>"), lambda v: J.json_type(v) == "STRING")
    return F.transform(strings, lambda v: J.variant_value(v, "string"))


def tweet_mentions(lines: DataFrame) -> DataFrame:
    """Who mentions whom: user_name and mentioned ``handle`` of every accepted line, one row per mention.

    A line without mentions gives one row with a NULL handle. Elements that
    are not strings are skipped; mentions that are no array count as none.
    """
    df, picked = _with_pick(lines, ("mentions",)), F.col(_PICKED)
    return (df.where(reject_reason(F.col(_KIND), picked).isNull())
            .select(F.coalesce(J.variant_value(picked["username"], "string"), F.lit(schemas.DEFAULT_USER_NAME)).alias("user_name"),
                    F.explode_outer(mentioned_handles(picked)).alias("handle")))


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Typed tweets from landed lines, one row per accepted line.

    A line is rejected when blank, not JSON, not an object, without a non-null
    user_id, or when a present non-null read key has the wrong JSON type (ids
    must be integer literals within 64 bits, hashtags an array of strings, the
    other keys strings). Absent or null keys take the defaults in
    :mod:`plenum.schemas`. created_at follows the fixed-offset suffix rule and
    is NULL, not rejected, when it does not parse. Repeated lines and ids stay.
    """
    return accepted(classify_tweet_lines(lines))


def tweet_rejects(lines: DataFrame) -> DataFrame:
    """The lines :func:`parse_tweets` refuses, each with its first reason."""
    return rejected(classify_tweet_lines(lines))


def reject_summary(rejects: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines per UTC landing day and reason.

    ``rejects`` keyed by (file_name, line_no) is joined back to the landing
    time of ``lines``; callers that classify lines themselves should prefer
    :func:`reject_summary_from_classified`, which needs no join.
    """
    landed = lines.select("file_name", "line_no", "landed_at")
    return reject_summary_from_classified(rejects.join(landed, ["file_name", "line_no"]))


def reject_summary_from_classified(classified: DataFrame) -> DataFrame:
    """Per (landed_day, reason) counts over rows that carry reason and landed_at."""
    return (classified.where(F.col("reason").isNotNull())
            .groupBy(utc_day(F.col("landed_at")).alias("landed_day"), "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """created_at strings of object lines with the instants they name.

    One row per line that is a JSON object with a string created_at, whatever
    else is wrong with the line; ``raw`` is the string as written.
    """
    df = _with_pick(lines)
    v = F.col(_PICKED)["created_at"]
    return (df.where((F.col(_KIND) == F.lit(J.OBJECT)) & (J.json_type(v) == F.lit("STRING")))
            .select("file_name", "line_no",
                    J.variant_value(v, "string").alias("raw"))
            .withColumn("created_at", fixed_offset_instant(F.col("raw"))))


def landing_delays(classified: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """How late accepted lines land, per UTC landing day.

    ``classified`` is :func:`classify_tweet_lines` with ``landed_at`` kept.
    Columns: landed_day, n (accepted lines), timed (those with a created_at),
    late (landed more than ``late_after_hours`` after creation) and
    max_delay_hours (largest delay, NULL without timed lines). The delays show
    how much lateness a streaming watermark has to allow.
    """
    ok = classified.where(F.col("reason").isNull())
    delay_s = F.unix_micros("landed_at") - F.unix_micros("created_at")
    delay_h = (delay_s.cast("double") / F.lit(3_600_000_000.0))
    return (ok.groupBy(utc_day(F.col("landed_at")).alias("landed_day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("created_at").alias("timed"),
                 F.count(F.when(delay_h > F.lit(late_after_hours), 1)).alias("late"),
                 F.max(delay_h).alias("max_delay_hours")))
