"""Recognising licences by their sentences. Only built-in functions are used, and no shuffle.

A text is cut into sentences, those with legal words are normalised, and each known wording becomes
an identifier. Ordered rules then read licences off the sequence of identifiers, so that a licence
with a clause more or less is told from its relatives.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", ASE 2010.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.llm.corpus import field, pack_columns, sanitize_text, unpack_columns
from trailsift.llm.license_rules import (
    CATEGORIES,
    NORMALIZATION_RULES,
    GRANT_PREFIX_PATTERN,
    LEGAL_KEYWORDS,
    NOTICE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
)

# A single line break ends no sentence, because licence texts are wrapped; nor does "v.".
_SENTENCE_BREAK = r"(?<!\bv)[.!?]\s|\n[^\w\n]*+\n"
_MARKER_PATTERN = r"<([^<>]*)>"


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
) -> DataFrame:
    """Add ``licenses``, their ``license_category`` and the ``sentence_ids`` that show them.

    Licences have SPDX names where there are any, and are listed once each, in the order of the
    text. Terms that match no rule are ``LicenseRef-Unknown``. The category is the most restrictive
    of those found, or ``none``. Each row is judged alone, so repeated rows fare alike. A whole
    licence text counts as the licence of its title alone, whatever others it mentions.

    ``sentences`` and ``rules`` have the form of those in :mod:`trailsift.llm.license_rules`.
    """

    def identifiers(sentence: Column) -> Column:
        normalised = _normalize_sentence(sentence)
        names = F.nullif(
            F.array_join(_extract_markers(normalised, sentences), ","), F.lit("")
        )
        # A word like "subject" in plain prose must not break up the notice around it.
        is_legal = _contains_any(sentence, NOTICE_KEYWORDS) | normalised.rlike(
            GRANT_PREFIX_PATTERN
        )
        return F.when(is_legal, F.coalesce(names, F.lit("other")))

    rows = with_computed_columns(
        pack_columns(docs), lowered=F.lower(sanitize_text(field(text_col)))
    )
    legal = F.filter(F.split("lowered", _SENTENCE_BREAK), _has_legal_keyword)
    listed = F.upper(
        F.translate(F.array_join(F.transform(legal, identifiers), ","), " ,", "- ")
    )
    rows = with_computed_columns(
        rows,
        sequence=F.when(_has_legal_keyword(F.col("lowered")), listed).otherwise(""),
    )
    whole_ids = [(name, rf"(?<!\S)(?:{pattern})(?!\S)") for name, pattern in rules]
    rows = with_computed_columns(
        rows, licenses=F.array_distinct(_extract_markers(F.col("sequence"), whole_ids))
    )
    return unpack_columns(
        rows,
        "licenses",
        license_category=_categorize_licenses(F.col("licenses")),
        sentence_ids=F.array_remove(F.split("sequence", " "), ""),
    )


def _has_legal_keyword(text: Column) -> Column:
    return _contains_any(text, LEGAL_KEYWORDS)


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(operator.or_, map(text.contains, words))


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(_apply_replacements(sentence, NORMALIZATION_RULES))


def _apply_replacements(text: Column, table: Iterable[tuple[str, str]]) -> Column:
    for replacement, pattern in table:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _extract_markers(text: Column, table: Iterable[tuple[str, str]]) -> Column:
    """The names of the table's patterns as they occur in the text. Earlier patterns take first."""
    marked = _apply_replacements(
        text, ((f"<{name}>", pattern) for name, pattern in table)
    )
    return F.regexp_extract_all(marked, F.lit(_MARKER_PATTERN))


def _categorize_licenses(licenses: Column) -> Column:
    names = F.array_join(licenses, "\n")
    found = (
        F.when(names.rlike(f"(?m)^(?:{pattern})"), name) for name, pattern in CATEGORIES
    )
    return F.coalesce(*found, F.lit("none"))
