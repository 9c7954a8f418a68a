"""Tests that Spark-native quality metrics match a Python reference and filter decisions match the labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_docs_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import records
from triplint import InputError
from triplint.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    quality_divergence,
    score_quality,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def generate_text_with_stopwords(seed, num_words):
    """Generate synthetic text in which every other word is one of four stopwords."""
    rng = random.Random(seed)
    stopwords = ["about", "after", "again", "among"]
    return " ".join(
        f"{rng.choice(stopwords)} {word}"
        for word in generate_text(seed, num_words // 2).split()
    )


def test_quality_divergence_on_sample_data(spark, sample):
    result_df = quality_divergence(spark, sample)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    results_by_id = collect_by_key(result_df)
    for doc in read_table_rows(sample, "documents"):
        assert (
            results_by_id[doc["doc_id"]].items()
            >= reference_metrics(doc["text"]).items()
        )
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in read_table_rows(sample, "labels")
    )
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    high_quality_rows = [
        results_by_id[label["doc_id"]]
        for label in read_table_rows(sample, "labels")
        if label["quality"]
    ]
    assert sum(
        not row["kept"] and not row["base_failed"] for row in high_quality_rows
    ) <= 0.01 * len(high_quality_rows)


def test_scores_unlabelled_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\r\nx\n<#>",
        generate_text(1, 15) + " end " + generate_text(1, 9),
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(30)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    docs = add_conflicting_columns(
        create_docs_df(spark, rows), "kept", "word", "count", "n_words"
    )
    references = fit_references(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [reference.lang for reference in references] == [None]
    for row, (doc_id, text) in zip(
        records(score_quality(docs, references)), rows, strict=True
    ):
        assert row.items() >= {"doc_id": doc_id, **reference_metrics(text)}.items()
        assert row["kept"] is not None and not (row["kept"] and row["base_failed"])
        assert (row["class_distance"] is None) == (row["n_words"] == 0)


def test_scores_very_long_document(spark):
    (row,) = score_quality(
        documents(spark, [f"{generate_text(1, 200_000)} {generate_text(1, 100)}"]), []
    ).collect()
    assert (row.n_words, row.n_repeat_words) == (200_100, 200)


def test_histogram_filters_apply_independently_and_skip_short_texts(spark):
    train_df = documents(
        spark, [generate_text_with_stopwords(seed, 400) for seed in range(30)]
    ).withColumn("lang", F.lit("aa"))
    noisy_text = generate_text_with_stopwords(51, 400).replace("z", "$$$$$$")
    docs = documents(
        spark,
        [
            generate_text_with_stopwords(50, 400),
            noisy_text,
            generate_text(52, 400),
            generate_text(52, 40),
        ],
    )
    scored_rows = records(score_quality(docs, fit_references(train_df)))
    assert [row["kept"] for row in scored_rows] == [True, False, False, True]
    assert (
        scored_rows[1]["word_distance"] < 0.2 and scored_rows[2]["class_distance"] < 0.1
    )
    assert [row["kept"] for row in records(score_quality(docs, []))] == [True] * 4


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5, 0.0], [0.0, 0.5, 0.5]),
    ]
    row = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(row) == pytest.approx([0, 1, math.sqrt(0.5)])


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    docs = documents(spark, ["a", "b"]).withColumn("lang", F.col("text"))
    assert (
        fit_references(docs.limit(0)) == []
        and score_quality(docs.limit(0), []).collect() == []
    )
    with pytest.raises(InputError, match="more than 1 values"):
        fit_references(docs, max_languages=1)
