"""CSV export of report results, for charting tools.

Nulls are written as empty fields and empty strings as quoted empty fields,
so the two read back distinctly.  Text is UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The writer trims white space at both ends of values by default; text is
# exported as it is (some callsigns keep a trailing space).
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quotes within a value are doubled, and a backslash stands for itself.
    "escape": '"',
}
# On reading, an unquoted empty field is the parser's null value and a quoted
# empty field its empty value.  Spark also maps any field equal to
# ``nullValue`` to null, so ``nullValue`` is set to a control character that
# exported text does not contain, leaving '""' to read as ''.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    # A quoted value may go over several lines.
    "multiLine": "true",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, columns in order."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV folder back under ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
