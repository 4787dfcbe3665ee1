"""Strict parsing of individual CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def line_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, with null for empty fields.

    Return null if the line is malformed or has the wrong number of fields.
    """
    is_well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(names) - 1}}}\z"
    )
    return F.when(
        is_well_formed,
        F.from_csv(line, ",".join(f"`{name}` string" for name in names), CSV_OPTIONS),
    )
