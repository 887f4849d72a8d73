"""Filtering URLs by what is known of others that follow the same path template. Built-in functions only.

Each host's paths form a tree that is built from the root down. Numbers and hexadecimal ids are wildcards from the
start. Among the children of a node, two kinds merge into the branch ``*``: rare segments, if there are so many that the
place is evidently a variable, and labelled branches whose share of bad URLs does not differ significantly from that of
their siblings. The subtrees of merged branches are then one. A leaf is a template, and it is rejected if its smoothed
share of bad URLs is high. That share leans on its sibling templates, and theirs on the rest of the host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from fleetposture.llm.url_rules import (
    ALLOW,
    BLOCK,
    content_label,
    extract_host,
    is_suspect,
    extract_path,
    with_matching_rule,
)
from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import lookup_join
from fleetposture.storage import materialize, materialize_and_clean_up

_HEX_ID = r"(?i)(?<![a-z0-9])(?=[a-f-]{0,63}[0-9])(?=[0-9-]{0,63}[a-f])[0-9a-f][0-9a-f-]{10,62}[0-9a-f](?![a-z0-9])"


@dataclass(frozen=True)
class TemplateSettings:
    """How templates are grown and judged.

    A segment is rare below ``min_support`` URLs, and ``min_variety`` rare siblings make a variable. Branches are
    similar within ``max_z`` standard errors. Purity is smoothed as if ``prior_weight`` more URLs had been labelled like
    those around. Around a host that is ``prior``.
    """

    min_support: int = 3
    min_variety: int = 8
    max_z: float = 2.0
    prior: float = 0.5
    prior_weight: float = 2.0
    reject_from: float = 0.85

    def __post_init__(self) -> None:
        if self.min_variety < 2:
            raise ValueError(
                "It takes at least two different segments to make a variable"
            )


def infer_path_templates(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """The template of each ``host`` and ``shape`` in ``urls``, whose boolean ``is_bad`` is null where it is unknown.

    Returns ``host``, ``shape``, ``template`` and the template's ``n_urls``, ``n_labelled``, ``n_bad`` and ``purity``.
    Only counts per distinct shape are shuffled. Paths of any depth are followed to their end: each step takes the
    unfinished ones through their next fork, and is stored before the next is built.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        count_if("is_bad").alias("n_bad"),
    )
    segments = _slice_after(split(coalesce("shape", lit("")), "/"), lit(0))
    steps = [
        materialize(
            shapes.withColumns({"rest": segments, "template": lit("")}), "paths"
        )
    ]
    while not (unfinished := steps[-1].filter("size(rest) > 0")).isEmpty():
        steps.append(
            materialize(
                _extend_templates(_advance_to_next_branch(unfinished), settings),
                "paths",
            )
        )

    paths = union_by_name(step.filter("size(rest) = 0") for step in steps)
    leaves = materialize(
        paths.groupBy("host", "template").agg(*_sum_counts()), "templates"
    )
    return lookup_join(
        paths.select("host", "shape", "template"),
        _with_purity(leaves, settings),
        ["host", "template"],
    )


def normalize_path(path: Column) -> Column:
    """``path`` with ``{id}`` for hexadecimal ids and ``{n}`` for numbers."""
    return regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), "[0-9]+", "{n}")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    A rule that fits decides (see ``with_rule``); elsewhere the template does. Templates learn from the rules' verdicts
    and, on other pages, from ``is_bad``: an expression over ``pages`` that is null where nothing is known. By default
    a host with a suspect word is bad, and other pages have the ``content_label`` of their ``html``, if there is one.
    So a URL that has not been fetched is judged by those that have. On a host without any label it is allowed.

    A null or schemeless ``url`` has an empty host and path, and one of any length is read whole. Null and repeated ids
    pass through, a repeated row counts each time, other columns are ignored, and no rows give none.
    """
    host = extract_host(col("url"))
    html = col("html") if "html" in pages.columns else lit(None).cast("string")
    label = (
        when(is_suspect(host), True).otherwise(content_label(html))
        if is_bad is None
        else is_bad
    )

    def compute() -> DataFrame:
        parts = pages.select(
            "page_id",
            host.alias("host"),
            extract_path(col("url")).alias("path"),
            label.alias("is_bad"),
        )
        known = {
            "shape": normalize_path(col("path")),
            "is_bad": coalesce(col("rule_verdict") == BLOCK, "is_bad"),
        }
        urls = materialize(
            with_matching_rule(materialize(parts, "labelled"), rules).withColumns(
                known
            ),
            "urls",
        )
        learned = when(col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
        verdict = coalesce("rule_verdict", learned).alias("verdict")
        judged = lookup_join(
            urls, infer_path_templates(urls, settings), ["host", "shape"]
        )
        return judged.select(
            "page_id", "host", "path", "rule", verdict, "template", "purity"
        )

    return materialize_and_clean_up(pages.sparkSession, "url-verdicts", compute)


def _with_purity(leaves: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Smooth from the outside in. Each step leaves out the labels of the next, so that none counts twice."""
    leaves = leaves.withColumn("parent", regexp_replace("template", r"/[^/]*+\z", ""))
    parents = leaves.groupBy("host", "parent").agg(*_sum_counts("parent_"))
    around = lookup_join(
        parents, leaves.groupBy("host").agg(*_sum_counts("host_")), "host"
    )

    purity = lit(settings.prior)
    for ring in ("host_{0} - parent_{0}", "parent_{0} - {0}", "{0}"):
        bad, labelled = (expr(ring.format(count)) for count in ("n_bad", "n_labelled"))
        purity = (bad + purity * settings.prior_weight) / (
            labelled + settings.prior_weight
        )
    return lookup_join(leaves, around, ["host", "parent"]).select(
        *leaves.drop("parent").columns, purity.alias("purity")
    )


def _advance_to_next_branch(paths: DataFrame) -> DataFrame:
    """Move the segments on which all paths of a node agree from ``rest`` to ``template``, and the next to ``segment``.

    Nodes are told apart by a hash here. Two that share one would only stop before their fork, which is harmless.
    """
    paths = paths.withColumn("node", xxhash64("host", "template"))
    places = paths.select("node", posexplode("rest").alias("place", "segment")).groupBy(
        "node", "place"
    )
    differing = places.agg(
        (F.min("segment") != F.max("segment")).alias("differs")
    ).filter("differs")
    forks = materialize(
        differing.groupBy("node").agg(F.min("place").alias("fork")), "forks"
    )
    fork = coalesce("fork", size("rest"))
    moved = {
        "template": concat_ws("/", "template", F.slice("rest", 1, fork)),
        "segment": get("rest", fork),
        "rest": _slice_after(col("rest"), fork),
    }
    return lookup_join(paths, forks, "node").withColumns(moved).drop("node", "fork")


def _slice_after(segments: Column, place: Column) -> Column:
    return F.slice(segments, place + 2, size(segments))


def _extend_templates(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Extend each path's ``template`` by the branch that its ``segment`` belongs to, if it has one at this level."""
    node = ["host", "template"]
    is_rare = col("n_urls") < settings.min_support
    branches = (
        paths.filter("segment IS NOT NULL")
        .groupBy(*node, "segment")
        .agg(*_sum_counts())
    )
    parents = branches.groupBy(*node).agg(
        count_if(is_rare).alias("variety"),
        F.sum("n_labelled").alias("all_labelled"),
        F.sum("n_bad").alias("all_bad"),
    )
    merges = is_rare & (
        col("variety") >= settings.min_variety
    ) | _is_similar_to_siblings(settings.max_z)
    named = lookup_join(branches, parents, node).select(
        *node, "segment", when(merges, "*").otherwise(col("segment")).alias("branch")
    )
    extended = lookup_join(paths, named, [*node, "segment"]).withColumn(
        "template", concat_ws("/", "template", "branch")
    )
    return extended.drop("segment", "branch")


def _is_similar_to_siblings(max_z: float) -> Column:
    """A pooled two-proportion z-test of a branch against all its siblings. Without labels on both sides it fails."""
    own = col("n_labelled").cast("double")
    others = (col("all_labelled") - col("n_labelled")).cast("double")
    gap = try_divide("n_bad", own) - try_divide(col("all_bad") - col("n_bad"), others)
    pooled = try_divide("all_bad", "all_labelled")
    variance = pooled * (1 - pooled) * try_divide(own + others, own * others)
    return coalesce(gap * gap <= max_z**2 * variance, lit(False))


def _sum_counts(prefix: str = "") -> list[Column]:
    return [
        F.sum(name).alias(prefix + name) for name in ("n_urls", "n_labelled", "n_bad")
    ]
