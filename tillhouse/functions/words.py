"""Tokenization of product titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]++"


def word_set(text: Column) -> Column:
    """Return the sorted, distinct lowercase tokens (sequences of letters, combining marks and digits).

    Tokens are accent-sensitive and are not Unicode-normalized.
    """
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))
    )
