"""String helpers for inventory data, where blanks, booleans and numbers are inconsistently formatted."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_substr,
)

ColumnOrName = Column | str

# Spark's trim removes only the ASCII space, but agents also pad with tabs, line breaks and non-breaking spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Strings treated as true after trimming and lowercasing.
TRUE_VALUES = ("true", "1", "t", "yes")

# Matches any character except a letter, digit or underscore. Excluding a-z first avoids most Unicode lookups.
_NOT_WORD = r"[[^a-z]&&[^\p{L}\p{N}_]]"


def string_array_literal(values: Sequence[str]) -> Column:
    """Return ``values`` as an ``array<string>`` literal, correctly typed even when empty."""
    return lit(list(values)).cast("array<string>")


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def first_non_empty(*columns: ColumnOrName, default: str | None = None) -> Column:
    """Return the first value in ``columns`` that is neither null nor ``''``, falling back to ``default``."""
    return coalesce(*map(non_empty, columns), lit(default))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase ``text`` so that manually entered values can be compared."""
    return lower(strip(text))


def is_true(flag: ColumnOrName) -> Column:
    """Parse a string flag as a boolean. Null and unrecognized values return false."""
    return coalesce(normalize_text(flag).isin(*TRUE_VALUES), lit(False))


def whole_number(text: ColumnOrName) -> Column:
    """Parse trimmed ``text`` as a 64-bit integer. Invalid values, including ``'100.0'`` and ``'100%'``, return null."""
    return regexp_substr(strip(text), lit(r"\A[+-]?[0-9]+\z")).try_cast("bigint")


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return whether ``text`` contains any of ``substrings``, ignoring case. Null input returns false."""
    return _search(lower(text), substrings)


def contains_word(text: ColumnOrName, words: Sequence[str]) -> Column:
    """Return whether ``text`` contains any of ``words`` with no adjacent letter, digit or underscore, ignoring case.

    Whole-word matching avoids false positives for short signatures, such as ``eset`` in ``Preset Editor``. Null input
    returns false.
    """
    return _search(concat(lit(" "), lower(text), lit(" ")), words, border=_NOT_WORD)


def _search(lowercase_text: Column, terms: Sequence[str], border: str = "") -> Column:
    """Match any of ``terms``. A first-character lookahead rejects most positions without trying every term."""
    terms = [term.lower() for term in terms if term]
    if not terms:
        return lit(False)
    first_chars = re.escape("".join(sorted({term[0] for term in terms})))
    pattern = (
        f"{border}(?=[{first_chars}])(?:{'|'.join(map(re.escape, terms))}){border}"
    )
    return coalesce(lowercase_text.rlike(pattern), lit(False))
