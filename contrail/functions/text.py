"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs and newlines included) plus the ASCII information
# separators U+001C-U+001F, which the feed's producers also strip.
_EDGE_SPACE = r"^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_callsign(callsign: Column) -> Column:
    """Remove white space at both ends; a null callsign becomes ``''``."""
    return F.coalesce(F.regexp_replace(callsign, "(?U)" + _EDGE_SPACE, ""), F.lit(""))


def empty_if_null(value: Column) -> Column:
    """Null text becomes ``''``."""
    return F.coalesce(value, F.lit(""))
