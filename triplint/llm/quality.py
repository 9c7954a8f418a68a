"""Score text quality by the distance between document and language histograms, using only built-in Spark functions.

Natural prose has a stable distribution of letters, spaces and punctuation, and of its language's most common words.
Menus, keyword lists, symbol noise and all-caps text do not. The reference distributions are fitted on the corpus
itself, and scoring a document requires no shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplint.errors import InputError
from triplint.llm.corpus import evaluate_once, null_to_empty, read_documents

# Size limits for the references, which are embedded in the query plan.
COMMON_WORDS = 24
MAX_LANGUAGES = 256

REPEAT_WINDOW = 8

# The character classes are lowercase or caseless letters, whitespace, these three patterns, and everything else.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"""[.,;:?'"()\-«»‘’“”„–—¿¡、。，]+""",
)
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"

_REFERENCES_TYPE = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


class LanguageReference(NamedTuple):
    """Reference character and word distributions for typical text in one language."""

    lang: str | None
    classes: list[float]  # proportion of each character class
    words: list[str]  # most common words
    shares: list[
        float
    ]  # relative frequency of each common word, followed by that of all other words combined


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Jensen-Shannon distances range from 0 (identical histograms) to 1."""

    min_words: int = 20
    max_repeated_pct: int = 30
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    # Below these lengths a histogram is too sparse, so its distance check is skipped.
    min_chars_for_classes: int = 80
    min_words_for_words: int = 150


DEFAULT_THRESHOLDS = QualityThresholds()


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _count_characters(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _proportions_with_remainder(counts: Column, total: Column) -> Column:
    """Convert counts to proportions of ``total``, appending the remainder as the last element."""
    return evaluate_once(
        counts,
        lambda values: F.transform(
            F.array_append(values, total - _array_sum(values)), lambda n: n / total
        ),
    )


def _character_stats(text: Column) -> Column:
    """Return a text's ``length``, whitespace (``white``) and ``symbols`` counts, and ``classes`` proportions."""

    def count_classes(residual: Column) -> Column:
        spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        counts = [
            _count_characters(residual, pattern)
            for pattern in (r"\s+", _SYMBOL_PATTERN, *_CHAR_CLASS_PATTERNS)
        ]
        return F.array(F.length(text), F.length(residual), spaces, *counts)

    def build_stats(counts: Column) -> Column:
        length, residual_length, spaces, other_whitespace, symbols, *class_counts = (
            counts[i] for i in range(5 + len(_CHAR_CLASS_PATTERNS))
        )
        classes = F.array(
            length - residual_length - spaces, spaces + other_whitespace, *class_counts
        ).cast("array<double>")
        return F.struct(
            length.alias("length"),
            (spaces + other_whitespace).alias("white"),
            symbols.alias("symbols"),
            _proportions_with_remainder(classes, F.greatest(length, F.lit(1))).alias(
                "classes"
            ),
        )

    # The cheap ASCII pattern strips most of the text first, so the Unicode patterns scan only the remainder.
    residual_text = F.regexp_replace(
        F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", ""),
        _LOWERCASE_PATTERN,
        "",
    )
    return evaluate_once(evaluate_once(residual_text, count_classes), build_stats)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def fit_references(
    docs: DataFrame,
    num_common_words: int = COMMON_WORDS,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` from all of its non-blank documents.

    Character class proportions are medians over documents, so they are robust to low-quality outliers. Ties between
    common words are broken by sort order. Unlabelled documents get a reference only if no document has a label.
    Raises ``InputError`` if there are more than ``max_languages`` labels.
    """
    texts = docs.select("lang", "text").where(F.col("text").rlike(r"\S"))

    # Rounding limits each median's aggregation state to 1,001 distinct values.
    medians = [
        F.median(F.round(F.col("classes")[i] * 1000))
        for i in range(len(_CHAR_CLASS_PATTERNS) + 3)
    ]
    char_stats = texts.select(
        "lang", F.inline(F.array(_character_stats(F.col("text"))))
    )
    languages = (
        char_stats.groupBy("lang").agg(F.array(*medians)).take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise InputError(f"The column lang has more than {max_languages} values")

    # An empty-string sentinel carries each text's word count, so it sums to the language total and ranks first.
    tokenized = texts.select("lang", _words(F.col("text")).alias("words"))
    words = tokenized.withColumn("size", F.size("words")).select(
        "lang", "size", F.explode(F.array_append("words", ""))
    )
    counts = words.groupBy("lang", F.col("col").alias("word")).agg(
        F.expr("sum(IF(col = '', size, 1)) AS uses")
    )
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("uses"), "word")),
    )
    top_words = sorted(
        ranked.where(F.col("rank") <= num_common_words + 1).collect(),
        key=lambda row: row.rank,
    )

    references = []
    for lang, classes in sorted(languages, key=lambda row: row.lang or ""):
        if lang is not None or len(languages) == 1:
            word_counts = {row.word: row.uses for row in top_words if row.lang == lang}
            total = word_counts.pop("")
            proportions = _normalise_counts(
                [*word_counts.values(), total - sum(word_counts.values())]
            )
            references.append(
                LanguageReference(
                    lang, _normalise_counts(classes), list(word_counts), proportions
                )
            )
    return references


def _normalise_counts(counts: Sequence[float]) -> list[float]:
    return [count / max(sum(counts), 1) for count in counts]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash, as duplicates must. Each step doubles the words a hash covers."""

    def combine_hashes(values: Column, width: int) -> Column:
        shifted = F.slice(values, width + 1, F.size(values))
        return F.zip_with(values, shifted, lambda left, right: F.xxhash64(left, right))

    hashes, width = words, 1
    while 2 * width <= REPEAT_WINDOW:
        hashes, width = (
            evaluate_once(hashes, partial(combine_hashes, width=width)),
            2 * width,
        )
    return F.size(F.array_distinct(hashes)) < F.size(words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Sorting makes duplicate windows adjacent."""

    def build_window(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy all the words for each window.
        window_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window_text.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_windows, i - 1).window, F.get(sorted_windows, i + 1).window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    count = evaluate_once(
        evaluate_once(F.sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _has_duplicate_window_hash(words), count
    ).otherwise(0)


def _nearest_reference(
    words: Column, classes: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return the reference language with the closest word distribution, and the text's distances from it."""
    references_col = F.from_json(
        F.lit(json.dumps([reference._asdict() for reference in references])),
        _REFERENCES_TYPE,
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def count_words(common_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return F.struct(
                word,
                (
                    F.size(common_words) - F.size(F.array_remove(common_words, word))
                ).cast("double"),
            )

        return F.map_from_entries(
            F.transform(F.array_distinct(common_words), build_entry)
        )

    def find_nearest(word_counts: Column) -> Column:
        def score_reference(reference: Column) -> Column:
            counts = F.transform(
                reference.words, lambda word: F.coalesce(word_counts[word], F.lit(0.0))
            )
            distance = jensen_shannon_distance(
                _proportions_with_remainder(counts, F.size(words)), reference.shares
            )
            return F.struct(distance.alias("distance"), reference.alias("reference"))

        return F.array_min(F.transform(references_col, score_reference))

    def compute_distances(nearest: Column) -> Column:
        return F.struct(
            nearest.reference.lang.alias("reference_lang"),
            jensen_shannon_distance(classes, nearest.reference.classes).alias(
                "class_distance"
            ),
            nearest.distance.alias("word_distance"),
        )

    nearest = evaluate_once(
        evaluate_once(F.filter(words, lambda word: word.isin(vocabulary)), count_words),
        find_nearest,
    )
    return F.when(
        (F.size(words) > 0) & F.lit(bool(references)),
        evaluate_once(nearest, compute_distances),
    )


def assess_text(
    text: Column,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Return a struct of a text's quality metrics and pass/fail flags. See ``score_quality`` for the fields."""
    text = null_to_empty(text)

    def compute_metrics(features: Column) -> Column:
        counts = {
            "n_words": F.size(features.words),
            "word_chars": features.characters.length - features.characters.white,
            "n_symbols": features.characters.symbols,
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(features.words),
        }
        return F.struct(
            F.struct(
                *(count.cast("bigint").alias(name) for name, count in counts.items())
            ).alias("counts"),
            features.characters.length.alias("chars"),
            _nearest_reference(
                features.words, features.characters.classes, references
            ).alias("nearest"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        counts, nearest = metrics.counts, metrics.nearest
        is_repetitive = (
            100 * counts.n_repeat_words > thresholds.max_repeated_pct * counts.n_words
        )
        base_failed = (counts.n_words < thresholds.min_words) | is_repetitive
        classes_failed = (metrics.chars >= thresholds.min_chars_for_classes) & (
            nearest.class_distance > thresholds.max_class_distance
        )
        words_failed = (counts.n_words >= thresholds.min_words_for_words) & (
            nearest.word_distance > thresholds.max_word_distance
        )
        result = counts.withField("base_failed", base_failed)
        result = result.withField(
            "kept",
            ~base_failed & ~F.coalesce(classes_failed | words_failed, F.lit(False)),
        )
        for name in ("reference_lang", "class_distance", "word_distance"):
            result = result.withField(name, nearest[name])
        return result

    features = F.struct(
        _words(text).alias("words"), _character_stats(text).alias("characters")
    )
    return evaluate_once(evaluate_once(features, compute_metrics), apply_thresholds)


def score_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute quality metrics and flags for every row, including duplicate rows. Only ``doc_id`` and ``text`` are read.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated 8-gram).
    ``base_failed`` flags short or repetitive texts. ``kept`` is true if the text passes those base rules and is within
    the ``class_distance`` and ``word_distance`` thresholds of ``reference_lang``.

    A null, empty or blank text fails, with zero counts and null distances. Without references, the distances are null
    and only the base rules apply.
    """
    return docs.select(
        "doc_id", F.inline(F.array(assess_text(F.col("text"), references, thresholds)))
    )


def quality_divergence(spark: SparkSession, location: str) -> DataFrame:
    """Score the quality of every document against references fitted on the same corpus."""
    docs = read_documents(spark, location)
    return score_quality(docs, fit_references(docs))
