"""Classify HTML regions as boilerplate from their markup, ignoring signals on elements that only wrap the article."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Class and id keywords that indicate boilerplate. The article keywords follow below.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright foot footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Boilerplate keywords that can also qualify a topic, as in "social history".
QUALIFYING_NAMES = frozenset("related share social".split())
STORY_NAMES = frozenset("article entry post story".split())
ARTICLE_NAMES = STORY_NAMES | {"content", "main"}
# Suffixes that describe only an element's layout or position.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box container content inner item left list panel right section slot text top wrap "
    "wrapper".split()
)
# Prefixes that describe an element's state or topic.
STATE_NAMES = frozenset("category has no tag with without".split())

MENTIONS_FURNITURE, IS_CALLED_FURNITURE = 1, 2
H1, H2 = 6, 5

# Pseudo-tag for a region opened by a comment count. With under MIN_STORY_WORDS of other prose, it is part of a byline.
COMMENT_COUNT_MARKER = "#comments"
MIN_STORY_WORDS = 20

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENT_COUNT = re.compile(
    r"(?i)\d{1,9} (?:comments?|reply|replies)|(?:comments|replies) \(\d{1,9}\)"
)
_COMPOUND_NAME = re.compile(
    f"({'|'.join(sorted(BOILERPLATE_NAMES))})(?:{'|'.join(sorted(LAYOUT_NAMES))})"
)


@dataclass(eq=False)
class Region:
    """An element flagged as boilerplate by tag (``by_tag``) or name (``named``), spanning ``blocks[first:end]``."""

    parent: "Region | None"
    tag: str
    by_tag: bool
    named: int
    first: int
    end: int = -1
    holds_article: bool = False
    holds_main: bool = False

    def note(self, flag: str) -> None:
        """Set the ``flag`` attribute on this region and all its ancestors."""
        region = self
        while region and not getattr(region, flag):
            setattr(region, flag, True)
            region = region.parent


class Block(NamedTuple):
    text: str
    words: int
    link_words: int
    sentence: bool
    heading: int
    in_article: bool
    in_article_element: bool
    region: Region | None


def classify_element_names(
    class_names: str, id_names: str, in_article: bool
) -> tuple[int, bool]:
    """Return the boilerplate signal strength of an element's names and whether they mark it as the article.

    A compound name is classified by its last word, as in English: ``site-footer`` is a footer, while ``related-work``
    only mentions a keyword. A leading keyword, as in ``footer-links``, also marks the element as part of the
    boilerplate, except for ``id_names`` inside an article: unlike ``class_names``, an id such as ``cookie-recipes``
    describes a section's topic. An article's own header contains its title and is not boilerplate.
    """
    strength, is_article = 0, False
    names = dict.fromkeys(id_names.split(), in_article) | dict.fromkeys(
        class_names.split(), False
    )
    for name, may_be_topic in names.items():
        parts = (part.lower() for part in _NAME_PARTS.findall(name))
        words = [
            compound[1] if (compound := _COMPOUND_NAME.fullmatch(part)) else part
            for part in parts
        ]
        if not words or words[0] in STATE_NAMES:
            continue
        keywords = BOILERPLATE_NAMES.intersection(words)
        if in_article or not STORY_NAMES.isdisjoint(words):
            keywords -= {"header"}
        if keywords:
            head = next(word for word in reversed(words) if word not in LAYOUT_NAMES)
            is_part = words[0] in keywords - QUALIFYING_NAMES and not may_be_topic
            strength = max(
                strength,
                (
                    IS_CALLED_FURNITURE
                    if head in keywords or is_part
                    else MENTIONS_FURNITURE
                ),
            )
        else:
            is_article |= not ARTICLE_NAMES.isdisjoint(words)
    return strength, is_article


def is_comment_count_heading(block: Block) -> bool:
    """Check for a heading like "3 comments". The number is required to rule out a section heading of the article."""
    return bool(
        block.heading and not block.link_words and _COMMENT_COUNT.fullmatch(block.text)
    )


def resolve_boilerplate_signals(
    regions: Sequence[Region], blocks: Sequence[Block]
) -> dict[Region | None, tuple[int, int]]:
    """Map each region, given in page order, to its boilerplate signals: the tag flag and the name strength.

    Both are inherited from ancestors. A region that wraps the article contributes neither, regardless of its name.
    """
    signals = _propagate_signals(regions, wrappers=set())
    content_blocks = [
        block for block in blocks if not is_boilerplate(signals[block.region])
    ]
    prose = [
        block
        for block in content_blocks
        if not block.heading and block.words > block.link_words
    ]
    prose_words = sum(map(plain_words, prose))
    has_own_article = any(block.in_article_element for block in prose)
    title_rank = max([H2, *(block.heading + 1 for block in content_blocks if prose)])
    cumulative_words = [0, *accumulate(map(plain_words, blocks))]
    cumulative_titles = [
        0,
        *accumulate(block.heading >= title_rank for block in blocks),
    ]
    cumulative_h1s = [0, *accumulate(block.heading == H1 for block in blocks)]

    def is_article_wrapper(region: Region) -> bool:
        word_count, title_count, h1_count = (
            sums[region.end] - sums[region.first]
            for sums in (cumulative_words, cumulative_titles, cumulative_h1s)
        )
        has_most_words = 2 * word_count > cumulative_words[-1]
        if region.holds_main or region.tag == "form" and region.holds_article:
            return True
        if region.tag == COMMENT_COUNT_MARKER:
            return prose_words < MIN_STORY_WORDS
        if not region.by_tag and region.named == MENTIONS_FURNITURE:
            return has_most_words and not has_own_article
        if has_own_article or word_count <= prose_words:
            return False
        if region.by_tag and region.tag == "article":
            # A nested article is a comment or a teaser, unless the outer article has no prose of its own.
            return True
        if region.by_tag and region.tag != "form":
            # These elements wrap the page only when their end tag is missing.
            return has_most_words and h1_count > 0
        return (
            (region.holds_article or has_most_words)
            if title_count
            else (region.holds_article and not prose)
        )

    return _propagate_signals(regions, set(filter(is_article_wrapper, regions)))


def find_article_indices(
    blocks: Sequence[Block], signals: Mapping[Region | None, tuple[int, int]]
) -> set[int]:
    """Return the indices of the blocks that the markup assigns to the article.

    The article ends with its own element if that contains most of the marked text. Trailing headings that introduce
    only boilerplate or teasers are excluded. If the article has no leading heading, an H1 directly above is included.
    """
    marked = [i for i, block in enumerate(blocks) if block.in_article]
    content = [i for i in marked if not is_boilerplate(signals[blocks[i].region])]
    inner = [i for i in content if blocks[i].in_article_element]
    inner_words, content_words = (
        sum(plain_words(blocks[i]) for i in indices) for indices in (inner, content)
    )
    body, end = (
        (inner, inner[-1] + 1)
        if 2 * inner_words > content_words
        else (content, len(blocks))
    )
    last = max((i for i in body if not blocks[i].heading), default=end)
    if any(block.in_article for block in blocks[last + 2 : last + 3]):
        end = last + 1

    indices = {i for i in marked if i < end}
    if content and content[0] and not blocks[content[0]].heading:
        previous_block = blocks[content[0] - 1]
        indices |= (
            {content[0] - 1}
            if previous_block.heading == H1 and not previous_block.link_words
            else set()
        )
    return indices


def is_boilerplate(signal: tuple[int, int]) -> bool:
    by_tag, name_strength = signal
    return bool(by_tag) or name_strength == IS_CALLED_FURNITURE


def plain_words(block: Block) -> int:
    return block.words - block.link_words


def _propagate_signals(
    regions: Sequence[Region], wrappers: set[Region]
) -> dict[Region | None, tuple[int, int]]:
    signals = {None: (0, 0)}
    for region in regions:
        by_tag, strength = inherited = signals[region.parent]
        signals[region] = (
            inherited
            if region in wrappers
            else (by_tag | region.by_tag, max(strength, region.named))
        )
    return signals
