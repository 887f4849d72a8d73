"""Normalize product names by stripping build-specific suffixes."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from fleetposture.functions.text import ColumnOrName, normalize_text

ARCHITECTURES = (
    "x64",
    "x86",
    "x86_64",
    "x86-64",
    "amd64",
    "arm64",
    "aarch64",
    "win32",
    "win64",
    "(?:32|64)[- ]?bit",
)

# Language codes and names that installers append. Two-letter codes are often ordinary words, so languages only
# match in brackets or after a dash.
LANGUAGES = (
    "ar",
    "cs",
    "da",
    "de",
    "el",
    "en",
    "es",
    "fi",
    "fr",
    "he",
    "hu",
    "it",
    "ja",
    "ko",
    "nb",
    "nl",
    "no",
    "pl",
    "pt",
    "ro",
    "ru",
    "sv",
    "th",
    "tr",
    "uk",
    "zh",
    "chinese",
    "deutsch",
    "english",
    "french",
    "german",
    "italian",
    "japanese",
    "spanish",
)

_BUILD = rf"(?:{'|'.join(ARCHITECTURES)}|(?:19|20)[0-9]{{2}})"
_LANGUAGE = rf"(?:{'|'.join(LANGUAGES)})(?:[-_][a-z]{{2}})?"
_QUALIFIER = rf"(?:{_BUILD}|{_LANGUAGE})"
_SUFFIX = (
    rf"(?: ?[(\[]{_QUALIFIER}(?:,? {_QUALIFIER}){{0,3}}[)\]]| - {_QUALIFIER}| {_BUILD})"
)


def family_key(name: ColumnOrName) -> Column:
    """Lowercase ``name``, collapse whitespace, and strip architecture, year and language suffixes."""
    normalized_name = regexp_replace(normalize_text(name), r"[\s\p{Z}]+", " ")
    return regexp_replace(normalized_name, rf"(?!\A){_SUFFIX}{{1,6}}\z", "")
