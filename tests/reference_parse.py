"""A plain-Python statement of the ingest rules, used as a brute-force check.

It follows the written rules line by line, with Python's own JSON parser,
independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json

DEFAULTS = {
    "id": 123, "created_at": "2021-05-10 08:02:33 CEST", "username": "USERNAME", "name": "NAME",
    "tweet": "TEXT", "hashtags": ["HASHTAG"], "partei": "PARTEI",
}
KEYS = ["id", "created_at", "user_id", "username", "name", "tweet", "hashtags", "partei"]


def _reject_constant(name):
    raise ValueError(name)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def _type_ok(key, v):
    if key in ("id", "user_id"):
        return _is_int(v)
    if key == "hashtags":
        return isinstance(v, list) and all(e is None or isinstance(e, str) for e in v)
    return isinstance(v, str)


def fixed_offset_instant(s):
    if s is None or len(s) < 20 or s[19] != " ":
        return None
    try:
        wall = dt.datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if s[:19] != wall.strftime("%Y-%m-%d %H:%M:%S"):
        return None
    offset = 1 if s[20:] == "CET" else 2
    return (wall - dt.timedelta(hours=offset)).replace(tzinfo=dt.timezone.utc)


def classify(value):
    """(reason or None, parsed object or None)."""
    if value.strip() == "" or all(c in " \t\n\r\x0b\x0c" for c in value):
        return "blank", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if obj.get("user_id") is None:
        return "missing_user_id", obj
    for k in KEYS:
        v = obj.get(k)
        if v is not None and not _type_ok(k, v):
            return "bad_type", obj
    return None, obj


def parse(value):
    """The typed tweet of an accepted line as a tuple, or None."""
    reason, obj = classify(value)
    if reason is not None:
        return None

    def get(k):
        v = obj.get(k)
        return DEFAULTS[k] if v is None else v

    return (get("id"), fixed_offset_instant(get("created_at")), obj["user_id"], get("username"),
            get("name"), get("tweet"), list(get("hashtags")), get("partei"))
