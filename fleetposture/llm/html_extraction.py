"""Extract the main text of web pages by classifying flat text blocks.

The classifier uses the shallow text features of Kohlschütter, Fankhauser and Nejdl (2010), the word count and link
density of a block and its two neighbours, together with signals from the surrounding markup.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    from_csv,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from fleetposture.llm.decision_tree import Tree, predict_tree, fit_tree
from fleetposture.llm.html_blocks import extract_text_blocks

MAX_TRAINING_BLOCKS = 5_000
MAX_DEPTH = 8

LABELLED_BLOCK_SCHEMA = (
    "page string, block int, words int, link_words int, sentence int, heading int, in_furniture int, "
    "named_furniture int, in_article int, is_content int"
)


def load_bundled_labels(spark: SparkSession) -> DataFrame:
    """Load a small hand-written ``LABELLED_BLOCK_SCHEMA`` table of synthetic pages in common layouts."""
    _, *lines = (
        files(__package__).joinpath("labelled_blocks.csv").read_text().splitlines()
    )
    lines_df = spark.range(1, numPartitions=1).select(
        explode(split(lit("\n".join(lines)), "\n")).alias("line")
    )
    return lines_df.select(
        from_csv("line", f"{LABELLED_BLOCK_SCHEMA}, what string").alias("row")
    ).select("row.*")


def fit_block_classifier(
    labelled_blocks: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = MAX_DEPTH,
) -> Tree:
    """Fit a tree on a deterministic sample of at most ``max_blocks`` rows of a ``LABELLED_BLOCK_SCHEMA`` table.

    Blocks with a null label still provide neighbour features. If no block is labelled, the tree never predicts content.
    """
    field_names = [field.split()[0] for field in LABELLED_BLOCK_SCHEMA.split(", ")]
    pages = labelled_blocks.groupBy("page").agg(
        sort_array(collect_list(struct(*field_names))).alias("blocks")
    )

    def build_example(block: Column, index: Column) -> Column:
        features = [
            value.alias(name)
            for name, value in _build_block_features(block, index).items()
        ]
        return struct(
            xxhash64(block).alias("draw"),
            block["is_content"].alias("is_content"),
            *features,
        )

    examples = (
        _with_page_features(pages)
        .select(inline(transform("blocks", build_example)))
        .dropna()
    )
    sample = examples.orderBy("draw").limit(max_blocks).drop("draw").toArrow()
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = columns.pop("is_content") > 0
    return fit_tree(columns, labels, max_depth)


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``) without a shuffle.

    Returns ``page_id``, ``url``, ``text`` (the content blocks in page order, one per line), ``n_blocks`` and
    ``n_content_blocks``. A page that is null, empty or has no content gets an empty ``text``. Null and duplicate ids
    and URLs pass through; other columns are ignored, and empty input produces an empty result. Each page is parsed in
    full, in time linear in its length. The default classifier is fitted on the data from ``load_bundled_labels``.
    """
    tree = (
        fit_block_classifier(load_bundled_labels(pages.sparkSession))
        if classifier is None
        else classifier
    )
    parsed = _with_page_features(
        pages.select("page_id", "url", extract_text_blocks(col("html")).alias("blocks"))
    )
    classified = parsed.withColumn(
        "content",
        F.filter(
            "blocks",
            lambda block, index: predict_tree(
                tree, _build_block_features(block, index)
            ),
        ),
    )
    return classified.select(
        "page_id",
        "url",
        array_join(col("content")["text"], "\n").alias("text"),
        size("blocks").alias("n_blocks"),
        size("content").alias("n_content_blocks"),
    )


def _with_page_features(pages: DataFrame) -> DataFrame:
    """Add ``marks_article``: whether the page's article markup covers a real article rather than a teaser.

    Ignoring boilerplate, the article blocks must contain a heading or over a third of the page's non-link words.
    """

    def count_non_link_words(blocks: Column) -> Column:
        return aggregate(
            blocks,
            lit(0),
            lambda acc, block: acc + block["words"] - block["link_words"],
        )

    body_blocks = F.filter(
        "blocks", lambda block: block["in_furniture"] + block["named_furniture"] == 0
    )
    article_blocks = F.filter(body_blocks, lambda block: block["in_article"] == 1)
    has_article = exists(article_blocks, lambda block: block["heading"] > 0) | (
        count_non_link_words(article_blocks) > count_non_link_words(body_blocks) / 3
    )
    # Use explode to stop the optimizer from inlining this expression, which would rescan the page once per block.
    return pages.withColumn("marks_article", explode(array(has_article.cast("int"))))


def _build_block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the classifier features for the element of ``blocks`` at ``index``. A missing neighbour has zero words."""
    features = {
        "in_furniture": block["in_furniture"],
        "named_furniture": block["named_furniture"],
        "in_article": block["in_article"],
        "beside_article": col("marks_article") * (1 - block["in_article"]),
        "heading": block["heading"],
        "sentence": block["sentence"],
    }
    blocks_by_prefix = {
        "": block,
        "previous_": get("blocks", index - 1),
        "next_": get("blocks", index + 1),
    }
    for prefix, source_block in blocks_by_prefix.items():
        features[f"{prefix}link_density"] = coalesce(
            try_divide(source_block["link_words"], source_block["words"]), lit(0.0)
        )
        features[f"{prefix}words"] = coalesce(source_block["words"], lit(0))
    return features
