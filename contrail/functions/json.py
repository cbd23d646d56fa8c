"""Typed access to JSON values held as ``VARIANT``.

Feed responses hold mixed-type arrays, and messages and archives hold
objects whose fields may be missing, null or of the wrong JSON type.  Bodies
are parsed once with ``try_parse_json`` (invalid text gives null) and values
are read with a JSON-type check, so a string in a numeric position, or a
number in a text position, reads as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; invalid or empty text gives null.

    The parser stops after the first complete value.  To refuse text after it,
    the value must also be the one element of an array and the one field of an
    object: no text can close both early.
    """
    t = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    held = F.try_parse_json(F.when(alone, F.concat(F.lit('{"v":'), t, F.lit("}"))))
    return F.try_variant_get(held, "$.v", "variant")


def kind(v: Column) -> Column:
    """The JSON type of a variant: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def as_array(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``, or null when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant (null when missing)."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column) -> Column:
    """A JSON string's value; null for any other JSON type."""
    return F.when(kind(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def number(v: Column, raw: Column | None = None) -> Column:
    """A JSON number as a double, with or without a fraction; null otherwise.

    ``raw`` is the same value's JSON text, when known.  The variant holds
    decimal numbers as decimals, which have no negative zero, so the text is
    preferred for the value and the variant decides the type.
    """
    value = F.try_variant_get(v, "$", "double")
    if raw is not None:
        value = F.coalesce(raw.try_cast("double"), value)
    return F.when(kind(v).rlike(_NUMBER), value)


def boolean(v: Column) -> Column:
    """A JSON boolean; null for any other JSON type."""
    return F.when(kind(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def epoch_seconds(v: Column, raw: Column | None = None) -> Column:
    """A JSON number of epoch seconds as a timestamp."""
    return F.timestamp_seconds(number(v, raw))


def iso_timestamp(v: Column) -> Column:
    """A JSON string in ISO-8601 form (with offset) as a timestamp."""
    return F.try_to_timestamp(text(v))


# ISO-8601 with microseconds, as the producers write stamps (always UTC).
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Run stamp used in archive and response file names.
NAME_STAMP_FORMAT = "yyyyMMdd_HHmmss"

# to_json options: keep null fields as JSON null.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text with microseconds and a ``+00:00`` offset, in any session zone.

    ``date_format`` renders in the session zone, so the instant is first
    shifted to show its UTC wall-clock time there.
    """
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall, ISO_FORMAT), F.lit("+00:00"))
