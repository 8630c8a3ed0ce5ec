"""JSON expressions for feed messages."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The post fields the jobs read, and where each sits in a message. Other
# keys of a message are ignored.
PATHS = {
    "id_str": ("id_str",),
    "created_at": ("created_at",),
    "text": ("text",),
    "lang": ("lang",),
    "location": ("user", "location"),
    "screen_name": ("user", "screen_name"),
    "user_id": ("user", "id_str"),
    "name": ("user", "name"),
    "description": ("user", "description"),
    "followers_count": ("user", "followers_count"),
    "verified": ("user", "verified"),
    "hashtags": ("entities",),
    "deleted_id": ("delete", "status", "id_str"),
}
# Fields that aren't strings.
TYPES = {"followers_count": "bigint", "verified": "boolean"}
ALL_FIELDS = ("id_str", "created_at", "text", "lang", "location", "screen_name", "hashtags")

# The key of an object read after each message. No message can hold it.
_END = f"end_{uuid.uuid4().hex}"


def _schema(paths: Iterable[tuple[str, ...]]) -> str:
    """Struct fields that hold the value at each path as a Variant."""
    below: dict[str, list[tuple[str, ...]]] = {}
    for key, *rest in paths:
        below.setdefault(key, []).append(tuple(rest))
    kind = lambda rests: f"struct<{_schema(rests)}>" if all(rests) else "variant"
    return ", ".join(f"`{key.replace('`', '``')}`: {kind(rests)}" for key, rests in below.items())


def _read(value: Column | str, paths: Iterable[tuple[str, ...]]) -> Column:
    """One parse of a message, holding the values at ``paths``.

    The message is read as an element of a JSON array, followed by an object with a key of its own.
    Only when the array has these two elements is the message one complete JSON value: text that
    follows it, or that closes the array early, leaves out or moves the second. Values stay
    Variants, so that none is turned into a string.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = F.concat(F.lit("["), v, F.lit(f',{{"{_END}":1}}]'))
    fields = ", ".join(filter(None, [_schema(dict.fromkeys(paths)), f"{_END}: int"]))
    return F.from_json(text, f"array<struct<{fields}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _value_at(parsed: Column, path: tuple[str, ...]) -> Column:
    node = F.get(parsed, F.lit(0))
    for key in path:
        node = node.getField(key)
    return node


def _string(node: Column) -> Column:
    """A Variant's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def parse_post(value: Column | str, fields: Iterable[str] = ALL_FIELDS) -> Column:
    """One parse of a message, holding what ``fields`` need."""
    return _read(value, [PATHS[f] for f in fields])


def post_field(parsed: Column, field: str) -> Column:
    """One field of a parse by its post name: the JSON string there (or value of its own type), else null."""
    node = _value_at(parsed, PATHS[field])
    if field == "hashtags":
        texts = F.transform(F.try_variant_get(node, "$.hashtags", "array<variant>"), lambda t: _string(F.try_variant_get(t, "$.text", "variant")))
        return F.filter(texts, lambda t: t.isNotNull())
    if field in TYPES:
        return F.try_variant_get(node, "$", TYPES[field])
    return _string(node)


def is_corrupt(parsed: Column) -> Column:
    """True when a message is null or not one complete JSON object."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[_END].isNotNull()
    return ~F.coalesce(whole, F.lit(False))


def string_at(value: Column | str, path: str) -> Column:
    """The JSON string at a dotted ``path`` of a message, such as ``user.screen_name``, else null.

    Null for a message that is not one complete JSON object, and where the value is missing or
    not a JSON string.
    """
    keys = tuple(p for p in path.split(".") if p != "")
    if not keys:
        raise ValueError("empty path")
    parsed = _read(value, [keys])
    return F.when(~is_corrupt(parsed), _string(_value_at(parsed, keys)))
