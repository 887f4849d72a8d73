"""Reading URLs and matching them against allow and block lists. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    width_bucket,
)

from fleetposture.llm.corpus import WORD_PATTERN, ascii_lower, or_empty
from fleetposture.operators.joins import broadcast_if_small, lookup_join
from fleetposture.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Words that make a host suspect when they stand alone between its dots and hyphens.
SUSPECT_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# A page with fewer words of its own is thin, and one with at least the larger number is substantial.
THIN_PAGE_WORDS = 20
SUBSTANTIAL_PAGE_WORDS = 50

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NON_CONTENT_PATTERN = (
    r"(?is)<(script|style|title|nav|aside|footer|a)\b.*?(?:</\1\s*+>|\z)|<[^>]*+>?"
)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A to Z lower-cased. Empty if there is no ``://``."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def is_suspect(
    host: Column, suspect_words: tuple[str, ...] = SUSPECT_HOST_WORDS
) -> Column:
    return arrays_overlap(split(host, "[^a-z]+"), lit(list(suspect_words)))


def content_label(html: Column) -> Column:
    """True for a thin page, false for a substantial one, and null between the two or without a page.

    Markup, scripts, links and a site's surroundings are not the page's own words. No single label is certain, but a
    template whose pages are nearly all thin, such as tag lists or calendars, is not worth fetching.
    """
    own_words = regexp_count(
        regexp_replace(html, _NON_CONTENT_PATTERN, " "), lit(WORD_PATTERN)
    )
    return (
        nullif(
            width_bucket(
                own_words, lit(THIN_PAGE_WORDS), lit(SUBSTANTIAL_PAGE_WORDS), 1
            ),
            lit(1),
        )
        == 0
    )


def with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule``, the longest host and path of ``rules`` that fits, and its ``rule_verdict``; both null if none does.

    ``urls`` has ``host`` and ``path``; ``rules`` has those and ``verdict``. A rule fits its host and all subdomains
    where the path starts with its own. Of equally long rules a blocking one wins. Rules with a null are ignored.
    Each distinct URL looks up those beginnings of its path that are as long as some rule of one of its domains. So the
    work for a URL does not grow with the number of rules, and no domain gathers its rules or URLs in one task.
    """
    listed = rules.select(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    )
    listed = materialize(listed.dropna().distinct(), "rules")
    lengths = materialize(
        listed.select("domain", length("prefix").alias("length")).distinct(),
        "rule-lengths",
    )

    deepest = lengths.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    places = (
        urls.select("host", "path")
        .distinct()
        .withColumn("labels", split("host", r"\."))
    )
    depths = sequence(lit(1), least(size("labels"), lit(deepest)))
    domain = explode(
        transform(
            depths, lambda depth: array_join(F.slice("labels", -depth, depth), ".")
        )
    )
    probes = lookup_join(
        places.withColumn("domain", domain),
        broadcast_if_small(lengths),
        "domain",
        "inner",
    )
    probes = probes.filter("length <= length(path)").withColumn(
        "prefix", left("path", "length")
    )

    name = concat("domain", "prefix")
    longest = F.max(
        struct(length(name), col("verdict") == BLOCK, name.alias("rule"), "verdict")
    ).alias("best")
    fitting = lookup_join(
        probes, broadcast_if_small(listed), ["domain", "prefix"], "inner"
    ).groupBy("host", "path")
    chosen = fitting.agg(longest).selectExpr(
        "host", "path", "best.rule", "best.verdict AS rule_verdict"
    )
    return lookup_join(urls.drop("rule", "rule_verdict"), chosen, ["host", "path"])
