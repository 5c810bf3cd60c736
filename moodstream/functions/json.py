"""JSON payload handling on Spark's VARIANT type.

Payloads arrive as text.  Each is parsed once into a VARIANT and every later step reads
fields from it, so a post is never parsed twice.  ``try_parse_json`` alone accepts text
with trailing garbage after the first value, so the payload is parsed inside a
two-element array whose second element is a sentinel string: the array only comes back
with exactly two elements, the second being the sentinel, when the payload held exactly
one JSON value surrounded by JSON white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel placed after the payload; written as a JSON escape so it can only match a
# payload that itself spells out this escape followed by a closing bracket.
_SENTINEL_JSON = '\n,"\\u0000\\u0001moodstream"]'
_SENTINEL_VALUE = "\u0000\u0001moodstream"

MALFORMED = "malformed_json"
NOTICE = "notice"
BAD_ID = "bad_id"
POST = "post"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DIGITS = r"^-?[0-9]+\z"  # "$" would also allow a line end after the digits


def wrapped_json(value: Column) -> Column:
    """The payload parsed inside ``[payload, sentinel]``; feed it to :func:`unwrap_json`.

    Materialize it as its own column (see ``operators.payload.with_json``) so the parse
    runs once per row.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(_SENTINEL_JSON)))


def unwrap_json(wrapped: Column) -> Column:
    """VARIANT of the payload when it held exactly one JSON value, else NULL."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def starts_as_object(value: Column) -> Column:
    return value.rlike(r"^[ \t\r\n]*\{")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when the path is missing."""
    return F.try_variant_get(v, path, "variant")


def has_field(v: Column, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return field(v, path).isNotNull()


def variant_type(x: Column) -> Column:
    return F.schema_of_variant(x)


def long_text(s: Column) -> Column:
    """Text of an optional minus and ASCII digits within 64 bits, as a number; else NULL."""
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def post_id(v: Column) -> Column:
    """The post id: a JSON integer, or a digit string, within signed 64 bits; else NULL."""
    idv = field(v, "$.id")
    kind = variant_type(idv)
    as_text = F.try_variant_get(idv, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(idv, "$", "bigint"))
        .when(kind == F.lit("STRING"), long_text(as_text))
    )


def triage(value: Column, v: Column) -> tuple[Column, Column]:
    """(outcome, id) of a routed message whose payload parsed to the object ``v``.

    ``v`` must come from :func:`with_json` over ``value`` with ``objects_only``.
    """
    pid = post_id(v)
    outcome = (
        F.when(v.isNull(), F.lit(MALFORMED))
        .when(~has_field(v, "$.text"), F.lit(NOTICE))
        .when(pid.isNull(), F.lit(BAD_ID))
        .otherwise(F.lit(POST))
    )
    return outcome, F.when(outcome == F.lit(POST), pid)


def stored_text(v: Column, path: str) -> Column:
    """A field as the stored table keeps it.

    A missing key gives '', a JSON null the text ``null``, strings themselves, numbers and
    booleans their JSON spelling, objects and arrays compact JSON text.

    Stored posts have dozens of such fields and looking one up costs most, so a field with a value is looked up once.
    """
    return F.coalesce(F.try_variant_get(v, path, "string"), F.to_json(field(v, path)), F.lit(""))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    x = field(v, path)
    return F.when(variant_type(x) == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def hashtags(v: Column) -> Column:
    """The non-empty texts listed in ``entities.hashtags``; entries of any other shape give none."""
    listed = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    return F.filter(F.transform(F.coalesce(listed, F.array()), lambda x: string_field(x, "$.text")), lambda t: t != "")


def _is_number(x: Column) -> Column:
    kind = variant_type(x)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def point(v: Column) -> Column:
    """struct(lon, lat) of a GeoJSON Point in ``coordinates``; NULL when there is none.

    The point must be an object of type "Point" whose "coordinates" array holds exactly two
    numbers, longitude first.
    """
    c = field(v, "$.coordinates")
    lon = field(c, "$.coordinates[0]")
    lat = field(c, "$.coordinates[1]")
    ok = (
        (string_field(c, "$.type") == F.lit("Point"))
        & _is_number(lon)
        & _is_number(lat)
        & field(c, "$.coordinates[2]").isNull()
    )
    return F.when(
        ok,
        F.struct(
            F.try_variant_get(lon, "$", "double").alias("lon"),
            F.try_variant_get(lat, "$", "double").alias("lat"),
        ),
    )
