"""Detect and redact credentials. All rules share one automaton, so a text is scanned once for any number of rules."""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplint.llm.automaton import SEPARATOR, compile_anchored, compile_start_finder
from triplint.llm.corpus import read_documents
from triplint.llm.tasks import ship_package, slices_by_size


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. Matches are leftmost-longest and non-overlapping.

    A match is reported if it is at least ``min_length`` bytes long. If the pattern has a group named ``value``, the
    minimum applies to that group instead. A match that is too short is discarded but still consumes its input.
    """

    kind: str
    pattern: str
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 28),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"Bearer +(?P<value>[A-Za-z0-9+/_.=-]+)", 32),
    SecretRule(
        "url_password", r"://[A-Za-z0-9_.%-]+:(?P<value>[A-Za-z0-9_.%+!$*=-]+)@", 4
    ),
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_BYTES_PER_PASS = 1 << 20

Span = tuple[str, int, int]


class SecretScanner:
    """Scans text with compiled rules. One pass finds match starts for all rules; anchored matchers then find the ends."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.start_finder = compile_start_finder([rule.pattern for rule in rules])
        self.followers = [compile_anchored(rule.pattern) for rule in rules]

    def spans(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield each text's (kind, start, end) spans as code point offsets, sorted by start and then by rule order."""
        for row_slice in slices_by_size(texts, _BYTES_PER_PASS):
            encoded_texts = (
                texts[row_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
            row_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
            spans_by_row = [[] for _ in encoded_texts]
            for start, rule_idx, end in sorted(
                self._matches(SEPARATOR.join(encoded_texts))
            ):
                row = np.searchsorted(row_offsets, start, "right") - 1
                spans_by_row[row].append(
                    (
                        self.rules[rule_idx].kind,
                        start - row_offsets[row],
                        end - row_offsets[row],
                    )
                )
            yield from map(_to_code_point_spans, encoded_texts, spans_by_row)

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.start_finder.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
        starts = np.flatnonzero(self.start_finder.accepts.any(axis=1)[states])
        for rule_idx, (rule, matcher) in enumerate(zip(self.rules, self.followers)):
            end = 0
            for start in starts[
                self.start_finder.accepts[states[starts], rule_idx]
            ].tolist():
                if start >= end:
                    end = matcher.longest_match(data, start)
                    if len(_extract_value(rule, data[start:end])) >= rule.min_length:
                        yield start, rule_idx, end


def _extract_value(rule: SecretRule, match: bytes) -> bytes:
    pattern = re.compile(rule.pattern.encode())
    return pattern.fullmatch(match)["value"] if "value" in pattern.groupindex else match


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    if not spans:
        return spans
    is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    char_offsets = np.concatenate([[0], np.cumsum(is_char_start)])
    return [
        (kind, int(char_offsets[start]), int(char_offsets[end]))
        for kind, start, end in spans
    ]


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by rule, and spans of
    different kinds may overlap. Null or empty text has no spans. Rows are scanned independently, without a shuffle.
    """
    ship_package(docs.sparkSession)
    scanner = _get_scanner(tuple(rules))

    @F.arrow_udf(_SPANS_TYPE)
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.spans(texts)), _ARROW_SPANS_TYPE)

    return docs.withColumn("secrets", find_secrets("text"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, merging overlapping spans.

    All rows are kept, and rows without secrets (including those with null text) are unchanged. The only other column
    affected is ``n_chars``, if present, which is updated to the length of the redacted text.
    """
    ship_package(docs.sparkSession)
    scanner = _get_scanner(tuple(rules))

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = list(scanner.spans(texts))
        replacements = [
            _replace(texts[row].as_py(), spans, placeholder)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(replacements, texts.type),
        )

    updated_cols = {"text": (redacted := redact("text"))}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(redacted != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updated_cols)


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


def summarise_secrets(scanned_docs: DataFrame) -> DataFrame:
    """Return each row's match count per base rule, a digest of its base spans, and all its spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Report where secrets occur in each document without exposing their values."""
    return summarise_secrets(with_secrets(read_documents(spark, location)))
