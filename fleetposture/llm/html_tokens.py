"""Tokenize HTML into tags and text in linear time for any input.

On some crawled pages ``html.parser`` raises or takes hours, and a single one would stop the whole job. As in a browser,
unclosed markup here extends to the end of the page, so no match fails and no input is rescanned.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

# Elements whose content is raw text, not markup, up to the matching end tag.
RAW_TEXT_TAGS = ("iframe", "script", "style", "textarea", "title")

_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_TAG = rf"(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=/]++|=\s*+{_VALUE}|/(?!>))*+)(?P<empty>/?)>?"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = re.compile(f"<(?:{_TAG}|{_COMMENT}|{_DECLARATION})", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)(?:\s*+=\s*+({_VALUE}))?", re.ASCII)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")


def tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(START, tag, attributes)``, ``(END, tag, "")`` and ``(TEXT, decoded text, "")`` tokens in page order.

    Comments, declarations and the content of ``RAW_TEXT_TAGS`` are skipped. ``<tag/>`` yields a start and an end token.
    """
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield TEXT, _decode_entities(page[pos : markup.start()]), ""
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag and not markup["end"]:
            yield START, tag, markup["attributes"]
        if markup["end"] or markup["empty"]:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    if pos < len(page):
        yield TEXT, _decode_entities(page[pos:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    """Map lowercased attribute names to values. Duplicates keep the first value; a missing value is an empty string."""
    return {
        name.lower(): _decode_entities(value.strip("\"'"))
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric ones because Python rejects integers with thousands of digits.

    Eight significant digits are enough to keep an invalid code point out of range.
    """
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
