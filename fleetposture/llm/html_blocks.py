"""Split a web page into a flat list of text blocks, each with the features used by the block classifier."""

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from fleetposture.llm.html_regions import (
    COMMENT_COUNT_MARKER,
    IS_CALLED_FURNITURE,
    Block,
    Region,
    find_article_indices,
    is_comment_count_heading,
    classify_element_names,
    resolve_boilerplate_signals,
)
from fleetposture.llm.html_tokens import END, START, parse_attributes, tokenize_html
from fleetposture.llm.word_arrays import make_text_udf

# Elements that end a block. Custom elements (hyphenated names) do too; all others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    **dict.fromkeys(
        "article aside blockquote div dl figure footer form h1 h2 h3 h4 h5 h6 header".split(),
        {"p"},
    ),
    **dict.fromkeys("hr main menu nav ol p pre section table ul".split(), {"p"}),
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
# Elements whose content is not rendered as text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements and ARIA roles that mark boilerplate around a page's main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

_FEATURE_FIELDS = (
    "words",
    "link_words",
    "sentence",
    "heading",
    "in_furniture",
    "named_furniture",
    "in_article",
)
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        [("text", pa.string()), *((name, pa.int32()) for name in _FEATURE_FIELDS)]
    )
)
_HEADING_RANKS = {f"h{level}": 7 - level for level in range(1, 7)}
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|(?<!-)visibility\s*:\s*hidden")
# Thai, Lao, Burmese, Khmer, kana and Han characters, which are written without spaces between words.
_UNSPACED_RUN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
_SENTENCE_END = re.compile(r"""[.!?…。！？؟।]["'”’»)]*\Z""")


def extract_text_blocks(html: Column) -> Column:
    """Return a page's non-blank text blocks in order. Null is treated as empty, and malformed HTML is parsed leniently.

    Each block has ``text`` (character references decoded, whitespace collapsed), ``words``, ``link_words``, ``heading``
    (6 for ``h1`` down to 1 for ``h6``, else 0) and ``named_furniture`` (see ``classify_element_names``). It also has
    the 0/1 flags ``sentence`` (ends a sentence outside a link), ``in_furniture`` (boilerplate by tag or role) and
    ``in_article``. In scripts written without spaces, two characters count as one word.
    """
    return make_text_udf(_parse_page_blocks, from_arrow_type(_BLOCKS_TYPE))(html)


def _parse_page_blocks(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_BlockParser().read(html or "") for html in pages.to_pylist()], _BLOCKS_TYPE
    )


def _ends_block(tag: str) -> bool:
    return tag in BLOCK_TAGS or "-" in tag


def _get_element_names(tag: str, attrs: dict[str, str]) -> tuple[str, str]:
    """Return an element's type names (``class``, ``itemprop``) and identifiers (``id``, ``aria-label``).

    Identifiers are skipped for headings, whose id only repeats the heading text.
    """
    label = "-".join(attrs.get("aria-label", "").split())
    identifiers = "" if tag in _HEADING_RANKS else f"{attrs.get('id', '')} {label}"
    return f"{attrs.get('class', '')} {attrs.get('itemprop', '')}", identifiers


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE.search(attrs["style"]) is not None
    )


def _count_words(text: str) -> int:
    unspaced_chars = 0 if text.isascii() else sum(map(len, _UNSPACED_RUN.findall(text)))
    return max(len(text.split()), unspaced_chars // 2)


class _ElementContext(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    unseen: bool = False
    linked: bool = False
    in_inline_furniture: bool = False
    heading: int = 0
    in_article: bool = False
    in_article_element: bool = False
    region: Region | None = None


class _BlockParser:
    def __init__(self):
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._blocks: list[Block] = []
        self._regions: list[Region] = []
        self._text: list[str] = []
        self._link_words = 0
        self._context = None
        self._after_break = False
        self._after_link = False
        self._only_inline_furniture = True

    def read(self, html: str) -> list[tuple]:
        for token_type, value, attributes in tokenize_html(html):
            if token_type == START:
                self._start_element(value, attributes)
            elif token_type == END:
                self._end_element(value)
            else:
                self._add_text(value)
        self._end_block()
        signals = resolve_boilerplate_signals(self._regions, self._blocks)
        article_indices = find_article_indices(self._blocks, signals)
        return [
            (
                block.text,
                *map(
                    int, (*block[1:5], *signals[block.region], index in article_indices)
                ),
            )
            for index, block in enumerate(self._blocks)
        ]

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._text.append(" ")
            self._after_break = True
        elif _ends_block(tag) and not self._open[-1].unseen:
            self._end_block()
        if tag == self._open[-1].tag == "a":
            self._end_element(tag)
        while self._open[-1].block_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end_element(self._open[-1].block_tag)
        if tag not in VOID_TAGS:
            self._open.append(self._inner_context(tag, parse_attributes(attributes)))
            self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if _ends_block(tag) and tag not in VOID_TAGS and not self._open[-1].unseen:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.region is not self._open[-1].region:
                self._close_regions(closed.region)
        if (
            tag in _HEADING_RANKS
            and self._blocks
            and is_comment_count_heading(self._blocks[-1])
        ):
            self._start_comments()

    def _close_regions(self, region: Region) -> None:
        while region is not self._open[-1].region:
            region.end, region = len(self._blocks), region.parent

    def _start_comments(self) -> None:
        """Mark the heading that just closed and the rest of its parent element as boilerplate."""
        region = Region(
            self._open[-1].region,
            COMMENT_COUNT_MARKER,
            False,
            IS_CALLED_FURNITURE,
            len(self._blocks) - 1,
        )
        self._regions.append(region)
        self._open[-1] = self._open[-1]._replace(region=region)
        self._blocks[-1] = self._blocks[-1]._replace(region=region)

    def _add_text(self, data: str) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        self._text.append(data)
        if not data.isspace():
            self._context, self._after_break, self._after_link = (
                self._context or context,
                False,
                context.linked,
            )
            self._link_words += _count_words(data) if context.linked else 0
            self._only_inline_furniture &= context.in_inline_furniture

    def _inner_context(self, tag: str, attrs: dict[str, str]) -> _ElementContext:
        parent = self._open[-1]
        tag_and_role = {tag, attrs.get("role")}
        is_block = _ends_block(tag)
        has_names = attrs and is_block and tag not in ("html", "body")
        name_signal, has_article_name = (
            classify_element_names(*_get_element_names(tag, attrs), parent.in_article)
            if has_names
            else (0, False)
        )
        in_article = (
            parent.in_article
            or has_article_name
            or not tag_and_role.isdisjoint(("article", "main"))
        )
        tag_signal = (
            tag in BOILERPLATE_TAGS
            and not (tag == "header" and in_article)
            or attrs.get("role") in BOILERPLATE_ROLES
        )
        tag_signal |= tag == "article" and parent.in_article_element
        # Pages with an open dialog set aria-hidden on all other content, so such a region may still be the article.
        is_aria_hidden = attrs.get("aria-hidden") == "true"
        name_signal = (
            IS_CALLED_FURNITURE
            if is_aria_hidden
            and has_names
            and tag_and_role.isdisjoint(("article", "main"))
            else name_signal
        )

        region = parent.region
        if tag_signal or name_signal:
            self._regions.append(
                region := Region(
                    region, tag, tag_signal, name_signal, len(self._blocks)
                )
            )
        for kind in tag_and_role & {"article", "main"} if region else ():
            region.note(f"holds_{kind}")
        return _ElementContext(
            tag,
            tag if is_block else parent.block_tag,
            parent.unseen or tag in NON_TEXT_TAGS or _is_hidden(attrs),
            parent.linked or tag == "a" and "href" in attrs,
            not is_block
            and (
                parent.in_inline_furniture
                or self._is_inline_furniture(attrs, is_aria_hidden)
            ),
            _HEADING_RANKS.get(tag, 0 if is_block else parent.heading),
            in_article,
            parent.in_article_element or "article" in tag_and_role,
            region,
        )

    def _is_inline_furniture(self, attrs: dict[str, str], is_aria_hidden: bool) -> bool:
        """Return whether an inline element is boilerplate. This only takes effect if it spans its entire block.

        Elements in headings and code are exempt, since class names like ``comment`` are only used for styling there.
        """
        parent = self._open[-1]
        if parent.heading or self._open_tags["pre"] or self._open_tags["code"]:
            return False
        return (
            is_aria_hidden
            or classify_element_names(attrs.get("class", ""), "", parent.in_article)[0]
            == IS_CALLED_FURNITURE
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            ends_sentence = (
                not self._after_link and _SENTENCE_END.search(text[-8:]) is not None
            )
            word_count = _count_words(text)
            context = self._context
            index = len(self._blocks)
            if self._only_inline_furniture:
                self._regions.append(
                    Region(
                        context.region,
                        "span",
                        False,
                        IS_CALLED_FURNITURE,
                        index,
                        index + 1,
                    )
                )
                context = context._replace(region=self._regions[-1])
            self._blocks.append(
                Block(
                    text,
                    word_count,
                    min(self._link_words, word_count),
                    ends_sentence,
                    *context[-4:],
                )
            )
        self._text, self._link_words, self._context, self._after_break = (
            [],
            0,
            None,
            False,
        )
        self._only_inline_furniture = True
