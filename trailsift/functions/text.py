"""Strict, null-safe parsing of raw text."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"

# Escape sequences for characters that would corrupt a TSV line or, like a byte order mark, be
# silently dropped from it.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": r"\ufeff"}


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    # Trimming scans the whole string and few lines need it, so check both ends first.
    needs_trim = reduce(
        operator.or_, map(text.endswith, WHITE_SPACE), F.ascii(text) <= ord(" ")
    )
    return F.when(needs_trim, F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text)


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def words(text: Column) -> Column:
    """Strip the text and split it on spaces, dropping empty tokens."""
    return F.array_remove(F.split(strip(text), " "), "")


def escape_field(text: Column) -> Column:
    """Backslash-escape backslashes, tabs, line breaks and byte order marks."""
    for character, sequence in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(sequence))
    return text


def unescape_field(text: Column) -> Column:
    """Decode the escape sequences produced by :func:`escape_field`."""
    # Use ``\b`` as a placeholder for escaped backslashes so they cannot start another sequence.
    unescaped = F.replace(text, F.lit(r"\\"), F.lit(r"\b"))
    for character, sequence in {**_ESCAPES, "\\": r"\b"}.items():
        unescaped = F.replace(unescaped, F.lit(sequence), F.lit(character))
    return F.when(text.contains("\\"), unescaped).otherwise(text)
