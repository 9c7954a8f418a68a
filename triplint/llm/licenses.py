"""Detect licences by sentence matching, using only built-in Spark functions and no shuffle.

Each sentence is normalised and mapped to the identifier of the known licence sentence it contains, if any. Rules
then match the sequence of identifiers, which distinguishes licences that share most of their text. See German, Manabe
and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.llm.corpus import evaluate_once, null_to_empty, read_documents
from triplint.llm.license_rules import (
    CATALOGUE,
    CATEGORIES,
    LicenseCatalogue,
    LicenseRule,
)

# A single line break is not a sentence boundary, because notices are wrapped. Neither is the full stop in "v. 2.0".
_SENTENCE_END = r"""[.!?](?<!\bv\.)["')]*\s|\n[ \t\r]*\n"""


def sentence_identifiers(
    text: Column, catalogue: LicenseCatalogue = CATALOGUE
) -> Column:
    """Return the identifiers of the known licence sentences in a text, in order of appearance."""
    patterns = [
        (pattern, F.lit(identifier))
        for identifier, pattern in catalogue.sentences.items()
    ]

    def contains_cue(sentence: Column) -> Column:
        return F.exists(F.lit(list(catalogue.cues)), lambda cue: sentence.contains(cue))

    def identify_sentence(sentence: Column) -> Column:
        cleaned = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        return _match_patterns(
            F.replace(cleaned, F.lit("licenc"), F.lit("licens")),
            patterns,
            r"(?<!\S)(?:{})(?!\S)",
        )

    # SPDX tags have no full stop, so append one to split each tag into its own sentence.
    lower_text = F.regexp_replace(
        F.lower(null_to_empty(text)), r"spdx-license-identifier.*", "$0. "
    )
    return F.flatten(
        F.transform(
            F.filter(F.split(lower_text, _SENTENCE_END), contains_cue),
            identify_sentence,
        )
    )


def match_rules(identifiers: Column, rules: Iterable[LicenseRule]) -> Column:
    """Return the distinct licences matched by a sequence of identifiers, most restrictive first.

    Matching runs from left to right, and each sentence is consumed by at most one rule.
    """

    def to_pattern(rule: LicenseRule) -> str:
        tokens = rule.sentences.split()
        return "".join(
            rf"(?:\Q<{token.rstrip('?')}>\E){'?' if token.endswith('?') else ''}"
            for token in tokens
        )

    def to_struct(rule: LicenseRule) -> Column:
        fields = {
            "rank": CATEGORIES.index(rule.category),
            "license": rule.license,
            "category": rule.category,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    return F.sort_array(
        F.array_distinct(
            _match_patterns(
                sequence, [(to_pattern(rule), to_struct(rule)) for rule in rules]
            )
        )
    )


def _match_patterns(
    text: Column, pattern_values: list[tuple[str, Column]], template: str = "{}"
) -> Column:
    """Find all matches of the patterns in a text and map each to the value of the first pattern it fully matches."""

    def lookup_value(match: Column) -> Column:
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), value)
                for pattern, value in pattern_values
            )
        )

    combined_pattern = template.format(
        "|".join(pattern for pattern, _ in pattern_values)
    )
    return F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), lookup_value
    )


def detect_licenses(text: Column, catalogue: LicenseCatalogue = CATALOGUE) -> Column:
    """Return a struct of the licences detected in a text. See ``scan_licenses`` for the fields."""

    def build_result(identifiers: Column) -> Column:
        return evaluate_once(
            match_rules(identifiers, catalogue.rules),
            lambda matches: F.struct(
                F.get(matches, 0).license.alias("license"),
                F.get(matches, 0).category.alias("category"),
                matches.license.alias("licenses"),
                identifiers.alias("sentence_ids"),
            ),
        )

    return evaluate_once(sentence_identifiers(text, catalogue), build_result)


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = CATALOGUE
) -> DataFrame:
    """Detect the licences in every row, including duplicate rows. Only ``doc_id`` and ``text`` are read.

    ``licenses`` lists all matches, sorted from most to least restrictive and then by name. ``license`` and
    ``category`` describe the first match, and ``sentence_ids`` lists the matched sentences. Texts with no licence,
    including null or empty ones, get empty lists and a null licence. An unknown licence grant is ``Unrecognised``.
    """
    return docs.select(
        "doc_id", F.inline(F.array(detect_licenses(F.col("text"), catalogue)))
    )


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read the corpus and return the licences declared in each document."""
    return scan_licenses(read_documents(spark, location))
