"""Unicode normalization and accent folding for precomposed, decomposed and unaccented Latin letters."""

import json
import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode Latin blocks, which cover all Vietnamese letters.
_LATIN_LETTERS = [
    chr(code) for code in chain(range(0xC0, 0x250), range(0x1E00, 0x1F00))
]
_DECOMPOSED_TO_COMPOSED = {
    parts: letter
    for letter in _LATIN_LETTERS
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}
_ACCENTED_TO_BASE = {
    letter: parts[0] for parts, letter in _DECOMPOSED_TO_COMPOSED.items()
} | {"đ": "d", "Đ": "D"}


def compose_accents(text: Column) -> Column:
    """Replace each decomposed Latin letter with its precomposed character, as in Unicode NFC."""
    composition_map = F.from_json(
        F.lit(json.dumps(_DECOMPOSED_TO_COMPOSED)), "map<string,string>"
    )
    graphemes = F.regexp_extract_all(text, F.lit(r"(?s).\p{M}*+"), 0)
    composed = F.transform(
        graphemes, lambda x: F.coalesce(F.when(F.length(x) > 1, composition_map[x]), x)
    )
    return F.when(text.rlike(r"\p{M}"), F.array_join(composed, "")).otherwise(text)


def fold_case_and_accents(composed_text: Column) -> Column:
    """Lowercase the text and strip accents, preserving character positions."""
    return F.lower(
        F.translate(
            composed_text,
            "".join(_ACCENTED_TO_BASE),
            "".join(_ACCENTED_TO_BASE.values()),
        )
    )
