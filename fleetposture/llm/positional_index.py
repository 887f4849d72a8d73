"""Positional inverted index for phrase and proximity search over a corpus, using only built-in Spark functions.

A phrase matches where the postings of all its terms share a document and an origin (the posting's position minus the
term's offset in the phrase). Posting lists of the rarest terms are intersected first, leaving few candidate origins to
verify against the common terms. To avoid skew, no step is keyed by term alone unless it can be pre-aggregated or split.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fleetposture.errors import OutputExists
from fleetposture.llm.corpus import ascii_lower, deduplicate_by_id, words
from fleetposture.operators.joins import broadcast_if_small, semi_join, lookup_join
from fleetposture.storage import drafting, exists, materialize

# ASCII alphanumerics and all non-ASCII characters. In Java this is six times as fast as the negated character class.
TERM_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"

ANCHORS_PER_WINDOW = 2
WINDOWS_PER_SEGMENT = 64
BUCKETS_PER_MAGNITUDE = 32

_POSTING_ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#position": "false",
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.block.size": str(16 << 20),
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """Index whose ``postings`` hold the ``term_id``, ``doc_id`` and zero-based ``position`` of every word in ``texts``.

    Term ids are hashes. Collisions only add candidate origins, because the final step compares the actual words.
    ``frequencies`` holds the ``count`` per ``term_id``, and ``word_counts`` holds ``n_words`` per ``doc_id``.
    """

    texts: DataFrame
    postings: DataFrame
    frequencies: DataFrame
    word_counts: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "PositionalIndex":
        """Index full texts without a shuffle. Null texts have no words; ids are handled by ``deduplicate_by_id``."""
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        postings = _build_postings(texts).select(
            xxhash64("term").alias("term_id"), "doc_id", "position"
        )
        postings = materialize(postings, "postings", **_POSTING_ENCODING)
        word_counts = postings.groupBy("doc_id").agg(count("*").alias("n_words"))
        return cls(texts, postings, postings.groupBy("term_id").count(), word_counts)

    def save(self, folder: str) -> None:
        """Atomically write the index to a new ``folder`` so that later benchmarks can reuse it.

        The texts are saved too, because stale postings would silently miss matches if the corpus changed. Postings
        are partitioned by term frequency and id, so a search reads only the partitions containing its rare terms.
        """
        spark = self.texts.sparkSession
        if exists(spark, folder):
            raise OutputExists(f"{folder} already exists")
        with drafting(spark, folder) as staging_dir:
            for name in ("texts", "frequencies", "word_counts"):
                getattr(self, name).write.parquet(f"{staging_dir}/{name}")
            with_counts = lookup_join(
                self.postings,
                spark.read.parquet(f"{staging_dir}/frequencies"),
                "term_id",
                "inner",
            )
            bucketed = (
                with_counts.withColumn("shelf", _term_bucket())
                .drop("count")
                .hint("rebalance", "shelf")
            )
            sorted_postings = bucketed.sortWithinPartitions(
                "shelf", "term_id", "doc_id", "position"
            )
            sorted_postings.write.save(
                f"{staging_dir}/postings",
                "parquet",
                partitionBy="shelf",
                **_POSTING_ENCODING,
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("texts", "frequencies", "word_counts")
        }
        schema = f"term_id long, doc_id {dict(tables['texts'].dtypes)['doc_id']}, position int, shelf int"
        return cls(
            postings=spark.read.schema(schema).parquet(f"{folder}/postings"), **tables
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        return (
            self.texts.select("doc_id")
            .join(self.word_counts, "doc_id", "left")
            .fillna({"n_words": 0})
        )

    def search(
        self, items: DataFrame, window: int, slop: int = 0, repeats: bool = True
    ) -> DataFrame:
        """Find all matches for each sliding window of ``window`` words in ``items`` (``item_id``, ``text``).

        A shorter item forms a single window, an item without words has none, and duplicate rows count once. With
        ``slop``, a window also matches if its rarest word is aligned and every other word is within ``slop`` of its
        expected position. If ``repeats`` is false, only a window's first occurrence in an item is searched and reported.

        Returns ``doc_id``, ``item_id``, the window's ``item_start`` and ``length``, its ``start`` in the document and
        ``displacement``, the maximum distance of any word from its expected position (0 for an exact match).
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        segments = materialize(
            self._with_rarest(
                _with_window_offsets(_split_into_segments(items, window), repeats)
            ),
            "segments",
        )
        origins = materialize(self._intersect_rarest(segments, slop), "origins")
        return _find_complete_windows(
            lookup_join(
                self._intersect_all(origins, segments, slop),
                segments,
                "segment",
                "inner",
            )
        )

    def _with_rarest(self, segments: DataFrame) -> DataFrame:
        """Add ``rarest``: the offsets of the least frequent terms in each window of a segment."""
        terms = segments.select("segment", posexplode("terms").alias("offset", "term"))
        terms = terms.withColumn("term_id", xxhash64("term"))
        term_counts = lookup_join(terms, self.frequencies, "term_id").fillna(
            {"count": 0}
        )
        by_rarity = term_counts.groupBy("segment").agg(
            sort_array(collect_list(struct("count", "offset")))["offset"].alias(
                "by_rarity"
            )
        )

        def get_rarest_offsets(start: Column) -> Column:
            in_window = F.filter(
                "by_rarity",
                lambda offset: offset.between(start, start + col("length") - 1),
            )
            return F.slice(in_window, 1, ANCHORS_PER_WINDOW)

        return segments.join(by_rarity, "segment").withColumn(
            "rarest", transform("steps", get_rarest_offsets)
        )

    def _intersect_rarest(self, segments: DataFrame, slop: int) -> DataFrame:
        """Find candidate origins where at least as many of a segment's anchor terms align as one window requires."""
        anchors = segments.withColumn(
            "offset", explode(array_distinct(flatten("rarest")))
        ).selectExpr(
            "xxhash64(terms[offset]) AS term_id",
            "segment",
            "offset",
            "size(rarest[0]) AS needed",
        )
        anchors = materialize(anchors, "anchors")
        matches = lookup_join(
            self._postings_near(anchors),
            broadcast_if_small(anchors),
            "term_id",
            "inner",
        )
        candidates = _with_shifts(matches, slop).withColumn(
            "origin", expr("position - offset - shift")
        )
        anchor_counts = candidates.groupBy(
            "segment", "doc_id", "origin", "needed"
        ).count()
        return anchor_counts.filter("count >= needed").select(
            "segment", "doc_id", "origin"
        )

    def _postings_near(self, terms: DataFrame) -> DataFrame:
        """Prune postings to the partitions of ``terms`` (a few hundred at most). A newly built index is unpartitioned."""
        if "shelf" not in self.postings.columns:
            return self.postings
        buckets = (
            semi_join(self.frequencies, terms, "term_id")
            .select(collect_set(_term_bucket()))
            .first()[0]
        )
        return self.postings.filter(col("shelf").isin(buckets))

    def _intersect_all(
        self, origins: DataFrame, segments: DataFrame, slop: int
    ) -> DataFrame:
        """Build ``misplaced`` for each origin: a map from each matched term's offset to its smallest displacement."""
        terms = lookup_join(
            origins, segments.select("segment", "terms"), "segment", "inner"
        ).select(*origins.columns, posexplode("terms").alias("offset", "term"))
        expected = _with_shifts(terms, slop).withColumn(
            "position", expr("origin + offset + shift")
        )
        # Texts are cheaper to shuffle than postings, so recompute the postings for the candidate documents.
        postings = _build_postings(
            self.texts.join(origins.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        matches = expected.join(postings, ["doc_id", "position", "term"], "left_semi")
        min_distances = matches.groupBy(*origins.columns, "offset").agg(
            F.min(F.abs("shift")).alias("distance")
        )
        return min_distances.groupBy(*origins.columns).agg(
            map_from_entries(collect_list(struct("offset", "distance"))).alias(
                "misplaced"
            )
        )


def _build_postings(texts: DataFrame) -> DataFrame:
    tokens = texts.select(
        "doc_id", posexplode(words(col("text"), TERM_PATTERN)).alias("position", "word")
    )
    return tokens.select(ascii_lower(col("word")).alias("term"), "doc_id", "position")


def _term_bucket() -> Column:
    return expr(
        f"int(length(string(count)) * {BUCKETS_PER_MAGNITUDE} + pmod(term_id, {BUCKETS_PER_MAGNITUDE}))"
    )


def _split_into_segments(items: DataFrame, window: int) -> DataFrame:
    """Split items into overlapping, bounded-length segments so adjacent windows share anchor terms and one search."""
    terms = items.select(
        "item_id",
        transform(words(col("text"), TERM_PATTERN), ascii_lower).alias("terms"),
    )
    with_length = (
        terms.filter("size(terms) > 0")
        .distinct()
        .withColumn("length", least(size("terms"), lit(window)))
    )
    segment_starts = sequence(
        lit(0), size("terms") - col("length"), lit(WINDOWS_PER_SEGMENT)
    )
    segments = with_length.withColumn("first", explode(segment_starts)).withColumn(
        "terms",
        F.slice("terms", col("first") + 1, col("length") + WINDOWS_PER_SEGMENT - 1),
    )
    return materialize(
        segments.withColumn("segment", monotonically_increasing_id()), "segments"
    )


def _with_window_offsets(segments: DataFrame, repeats: bool) -> DataFrame:
    """Add ``steps``, the window start offsets. Without ``repeats``, segments with only duplicate windows are dropped."""
    all_offsets = sequence(lit(0), size("terms") - col("length"))
    if repeats:
        return segments.withColumn("steps", all_offsets)
    windows = segments.withColumn("step", explode(all_offsets))
    by_phrase = windows.groupBy("item_id", expr("slice(terms, step + 1, length)"))
    deduped = by_phrase.agg(
        F.min(struct("first", "segment", "step")).alias("place")
    ).select("place.*")
    return segments.join(
        deduped.groupBy("segment").agg(sort_array(collect_list("step")).alias("steps")),
        "segment",
    )


def _with_shifts(df: DataFrame, slop: int) -> DataFrame:
    return df.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))


def _find_complete_windows(aligned: DataFrame) -> DataFrame:
    windows = aligned.select(
        "*", inline(arrays_zip("steps", "rarest")).alias("step", "anchors")
    ).withColumn(
        "distances",
        expr(
            "transform(sequence(step, step + length - 1), offset -> misplaced[offset])"
        ),
    )
    matches = windows.filter(
        "misplaced[anchors[0]] = 0 AND forall(distances, distance -> distance IS NOT NULL)"
    )
    return matches.selectExpr(
        "doc_id",
        "item_id",
        "first + step AS item_start",
        "length",
        "origin + step AS start",
        "array_max(distances) AS displacement",
    )
