"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text."""

import re
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from fleetposture.llm.corpus import WORD_PATTERN, or_empty
from fleetposture.llm.word_arrays import TokenizedTexts, make_text_udf, window_hashes

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Terminal punctuation in the major scripts, optionally followed by closing quotes, brackets or footnote numbers.
_SENTENCE_END = r"""[.!?:;…。！？؟।](?:["'”’»)\]\s]|\[\d+\]){0,16}$"""
# A sentence followed by one or two trailing words, such as a credit or a number.
_TRAILING_WORDS = r"[.!?](?: \S++){1,2}+\s*+$"
_MENU_SEPARATOR = r"\s[|>»›·•](?:\s|$)"
_NAVIGATION_PADDING = r"[ \t\r.!»›]*+"

# Site navigation labels in English, German, Spanish and French, matched against the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
    "share",
    "print",
    "startseite",
    "menü",
    "anmelden",
    "weiterlesen",
    "nach oben",
    "impressum",
    "inicio",
    "menú",
    "iniciar sesión",
    "leer más",
    "volver arriba",
    "compartir",
    "accueil",
    "se connecter",
    "lire la suite",
    "retour en haut",
    "partager",
)

# Phrases from legal notices, consent banners and placeholder text, in the same languages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "we use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "licensed under",
    "apache license",
    "general public license",
    "mit license",
    "spdx-license-identifier",
    "lorem ipsum",
    "dolor sit amet",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "términos de uso",
    "utiliza cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "conditions d'utilisation",
    "utilise des cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. Phrases and navigation lines are matched case-insensitively.

    A line of any length is boilerplate if boilerplate phrases make up more than ``max_notice_percent`` of it.
    """

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_percent: int = 15
    max_menu_separators: int = 1
    max_symbol_percent: int = 10
    max_lost_percent: int = 30
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def failed_rule(self, line: Column) -> Column:
        """Return the first failed rule (``navigation``, ``boilerplate``, ``punctuation``) or null. Blank lines pass."""
        is_nav_label = line.rlike(
            rf"(?iu)\A{_NAVIGATION_PADDING}{_build_phrase_pattern(self.navigation_lines)}{_NAVIGATION_PADDING}\z"
        )
        is_menu = regexp_count(line, lit(_MENU_SEPARATOR)) > self.max_menu_separators
        phrase_matches = regexp_extract_all(
            line,
            lit(rf"(?<!\p{{L}})(?iu){_build_phrase_pattern(self.boilerplate_phrases)}"),
            0,
        )
        is_boilerplate = length(array_join(phrase_matches, "")) > length(line) * (
            self.max_notice_percent / 100
        )
        is_symbol_heavy = regexp_count(line, lit(SYMBOL_PATTERN)) > length(line) * (
            self.max_symbol_percent / 100
        )
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(is_menu | is_nav_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                is_symbol_heavy
                | ~(line.rlike(_SENTENCE_END) | line.rlike(_TRAILING_WORDS)),
                "punctuation",
            )
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``clean_text``, quality metrics and a ``kept`` flag for each input row, without a shuffle.

    Raw text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier
    line), ``n_repeat_words`` (words in repeated windows) and ``base_failed`` (too short or repetitive).
    Cleaning metrics: ``removed_lines`` (zero-based ``line`` number, ``rule``) and ``lost_chars``. A document is
    ``kept`` if it passes the base checks and loses at most ``max_lost_percent`` of its characters.

    Null text is treated as empty and fails as too short. Rows with null or duplicate ids are evaluated independently;
    other columns are ignored. The same rules apply to texts and lines of any length. Empty input returns no rows.
    """
    return _with_quality_metrics(docs, col("doc_id"), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with failed lines removed from ``text``.

    Runs without a shuffle. Other columns pass through regardless of their names, as do null and duplicate ids.
    """
    accepted = _with_quality_metrics(docs, struct("*").alias("row"), rules).filter(
        "kept"
    )
    return accepted.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex alternation grouped by first character, so most text positions need only a few comparisons."""
    by_initial = groupby(
        sorted(filter(None, phrases), reverse=True), key=lambda phrase: phrase[0]
    )
    branches = (
        f"{re.escape(initial)}(?:{'|'.join(re.escape(phrase[1:]) for phrase in group)})"
        for initial, group in by_initial
    )
    return f"(?:{'|'.join(branches) or '(?!)'})"


def _with_quality_metrics(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    word_metrics_udf = make_text_udf(
        partial(_compute_word_metrics, window=rules.repeat_window),
        "n_words long, word_chars long, n_repeat_words long",
    )
    text = or_empty(col("text"))

    def evaluate_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"),
            rules.failed_rule(line).alias("rule"),
            line.alias("text"),
        )

    with_lines = docs.select(
        passthrough_col,
        word_metrics_udf(text).alias("words"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        length(text).cast("long").alias("n_chars"),
        transform(split(text, "\n"), evaluate_line).alias("lines"),
    )
    non_blank_lines = F.filter(
        col("lines")["text"], lambda line: line.rlike(WORD_PATTERN)
    )
    passed_lines = F.filter("lines", lambda line: line["rule"].isNull())
    failed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    metrics = with_lines.select(
        with_lines.columns[0],
        "words.*",
        "n_symbols",
        "n_chars",
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        array_join(passed_lines["text"], "\n").alias("clean_text"),
        transform(failed_lines, lambda line: line.dropFields("text")).alias(
            "removed_lines"
        ),
        length(array_join(failed_lines["text"], "")).cast("long").alias("lost_chars"),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "n_chars"
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _compute_word_metrics(texts: pa.Array, window: int) -> pa.Array:
    words = TokenizedTexts(texts)
    lengths = pc.utf8_length(words.values.view(pa.string())).to_numpy()
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[_find_repeated_windows(words, window)[:, None] + np.arange(window)] = (
        True
    )
    totals = [
        np.bincount(words.owners, weights, len(texts)).astype(np.int64)
        for weights in (lengths, is_repeated)
    ]
    return pa.StructArray.from_arrays(
        [words.counts, *totals], ["n_words", "word_chars", "n_repeat_words"]
    )


def _find_repeated_windows(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return start offsets of windows repeated within a text. Candidates are found by hash, then compared exactly."""
    starts = words.window_starts(window)
    starts = starts[
        _is_duplicated(
            window_hashes(words.hashes(), window)[starts].view(np.int64)
            + words.owners[starts]
        )
    ]
    ngram_ids = (
        words.joined(starts, np.full(len(starts), window))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return starts[_is_duplicated(words.owners[starts] << 32 | ngram_ids)]


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
