"""Tests for language identification accuracy on held-out documents and rejection of low-confidence predictions."""

import zlib

import pytest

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
from triplint.llm.language_id import (
    LanguageClassifier,
    drop_unidentified,
    fit_dictionaries,
    language_identification,
    with_language,
)
from triplint.runtime.frames import create_local_dataframe

FIRST = generate_text(1, 400)
SECOND = generate_text(2, 400)
DICTIONARIES = {"aa": FIRST.encode(), "bb": SECOND.encode()}


def create_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, rows, {"doc_id": "bigint", "text": "string", "lang": "string"}
    )


def test_held_out_accuracy(spark, sample):
    result_df = language_identification(spark, sample)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("predict_language(") == 1
    )
    predictions = collect_by_key(result_df)
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [
        doc_id for doc_id in labels if predictions[doc_id]["held_out"]
    ] == held_out_ids
    assert sum(
        predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    assert sum(row["rejected"] for row in predictions.values()) <= 0.02 * len(
        predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_prediction_uses_full_text():
    assert LanguageClassifier(DICTIONARIES).predict(FIRST * 5 + SECOND * 20)[0] == "bb"


def test_classifies_single_word():
    assert (
        LanguageClassifier(DICTIONARIES).predict(max(SECOND.split(), key=len))[0]
        == "bb"
    )


def test_handles_ties_and_fewer_than_two_languages():
    assert LanguageClassifier(
        {"bb": b"the same words", "aa": b"the same words"}
    ).predict("the same") == ("aa", 0.0)
    assert LanguageClassifier({"aa": b"a"}).predict("anything") == ("aa", 1.0)
    assert LanguageClassifier({}).predict("anything") == ("und", 0.0)


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 3 = ①"),
        (21, FIRST[:300].upper()),
        (None, SECOND),
        (None, SECOND),
    ]
    docs = add_conflicting_columns(
        create_docs_df(spark, rows), "score", "lang", "lang_pred", "rejected"
    )
    predictions = records(with_language(docs, DICTIONARIES))
    assert [row["doc_id"] for row in predictions if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        20,
    ]
    assert [row["lang_pred"] for row in predictions if not row["rejected"]] == [
        "aa",
        "bb",
        "bb",
    ]
    assert records(drop_unidentified(docs, DICTIONARIES)) == records(docs)[-3:]
    assert with_language(documents(spark, []), DICTIONARIES).collect() == []


def test_training_sample_is_bounded_and_skips_unusable_rows(spark):
    rows = [(doc_id, generate_text(doc_id, 50), "aa") for doc_id in range(40)]
    docs = create_labelled_df(
        spark,
        [
            *rows,
            (50, "text", None),
            (51, None, "bb"),
            (52, "123", "cc"),
            (None, "Ein Wort", "dd"),
        ],
    )
    dictionaries = fit_dictionaries(
        docs, documents_per_language=5, chars_per_document=20
    )
    assert {lang: len(content) for lang, content in dictionaries.items()} == {
        "aa": 5 * 20 + 4,
        "dd": 8,
    }
    assert fit_dictionaries(docs.repartition(3), 5, 20) == dictionaries
    assert fit_dictionaries(create_labelled_df(spark, [])) == {}
    with pytest.raises(InputError, match="more than 1 values"):
        fit_dictionaries(docs, max_languages=1)


def test_training_sample_includes_rows_with_null_ids(spark):
    docs = spark.range(2_000).selectExpr(
        "bigint(NULL) AS doc_id", "'word ' || id AS text", "'aa' AS lang"
    )
    assert (
        fit_dictionaries(docs, documents_per_language=16)["aa"].split()
        == [b"word"] * 16
    )
