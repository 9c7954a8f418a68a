"""Tests that the automaton-based secret scanner matches a regex reference. All credentials are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_docs_df,
    get_executed_plan,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import records
from triplint.llm.automaton import compile_anchored, compile_start_finder
from triplint.llm.secret_scanning import (
    RULES,
    SecretScanner,
    redact_secrets,
    secret_scan,
    summarise_secrets,
    with_secrets,
)

SCANNER = SecretScanner(RULES)

# (secret kind, regex, capture group, minimum length of that group)
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "apikey",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
]
FRAGMENTS += ["ABCD1234", "é", "😀", "0123456789ab", "f", "x", "\n", " " * 200]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan(*texts):
    return list(SCANNER.spans(pa.array(texts, pa.string())))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_base_spans_match_regex_reference(texts):
    assert scan(*texts) == [reference_spans(text) for text in texts]


def test_match_below_min_length_still_consumes_input():
    assert scan("token=token: abcdefgh", "é token: abcdefgh") == [
        [],
        [("assign", 2, 17)],
    ]


def test_matches_span_lanes_but_not_document_boundaries():
    texts = [
        "secret" + " " * 5_000 + "= " + "ab" * 5_000,
        "token=",
        "abcdefgh",
        "0" * 12,
        "0" * 12,
    ]
    assert scan(*texts) == [reference_spans(text) for text in texts]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        ),
        ("github", "ghp_" + "X" * 36),
        ("slack", "xoxb-" + "X" * 20),
        ("google", "AIza" + "X" * 35),
        ("stripe", "sk_live_" + "X" * 24),
        ("jwt", "eyJ" + "X" * 12 + ".eyJ" + "X" * 12 + "." + "X" * 12),
        ("bearer", "Bearer " + "X" * 32),
        ("url_password", "://someone:madeup@"),
    ],
)
def test_detects_additional_secret_formats(kind, secret):
    assert scan(f"é {secret} and so on") == [[(kind, 2, 2 + len(secret))]]


def test_compiled_dfa_is_minimal():
    # The textbook DFA has four states, plus a dead state for input that can no longer match.
    assert len(compile_anchored("(a|b)*abb").transitions) == 5
    assert len(compile_anchored("aa*|a+|(a+)+").transitions) == 3


def test_vectorized_run_matches_sequential_state_transitions():
    automaton = compile_start_finder(["x(aa)*y", r"\d[^b]{2,3}"])
    data = np.frombuffer(b"y" + b"a" * 1_000 + b"x bcd1" * 100, np.uint8)
    state, expected = 0, []
    for byte in data:
        expected.append(
            state := automaton.transitions[state, automaton.byte_classes[byte]]
        )
    assert automaton.run(data).tolist() == expected


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", "(?<=a)b", r"(a)\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_anchored(pattern)


def test_secret_scan_on_sample_data(spark, sample):
    result_df = secret_scan(spark, sample)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("find_secrets(") == 1
    )
    results_by_id = collect_by_key(result_df)
    assert sum(row["n_assign"] for row in results_by_id.values()) > 0
    for doc in read_table_rows(sample, "documents"):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_RULES
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert results_by_id[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    docs = create_docs_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "token=abcdef"), (None, "token=abcdef")],
    )
    rows = records(
        summarise_secrets(
            with_secrets(add_conflicting_columns(docs, "secrets", "spans", "kind"))
        )
    )
    assert [row["spans"] for row in rows if row["spans"]] == [
        "hex:0:30000",
        "assign:0:12",
        "assign:0:12",
    ]
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert (
        with_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(
        spark, [f"é token = {'ab' * 15} then AKIA{'X' * 16}.", "nothing here", None, ""]
    )
    redacted_rows = records(redact_secrets(add_conflicting_columns(docs, "secrets")))
    assert [row["text"] for row in redacted_rows] == [
        "é [REDACTED] then [REDACTED].",
        "nothing here",
        None,
        "",
    ]
    assert {row["secrets"] for row in redacted_rows} == {"unrelated"}
