"""Tests that each pipeline stage takes effect and preserves clean documents. Texts and credentials are synthetic."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support.results import records
from triplint.llm.corpus import read_documents
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.shared_folder import stored

BENCHMARK_ITEM = generate_text(99, 30)
DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, lang, None, len(text or ""))
        for doc_id, (text, lang) in texts.items()
    ]
    create_local_dataframe(spark, rows, DOCUMENT_TYPES).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_docs_df(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        1: (generate_text(1, 60), "aa"),
        2: (generate_text(2, 60), "bb"),
        3: ("1234 ...", "aa"),
        4: (None, None),
        5: (generate_text(1, 60).upper(), None),
        6: (f"{generate_text(6, 20)} {BENCHMARK_ITEM}", "bb"),
        7: (f"{generate_text(7, 40)} password=madeup123 end", "aa"),
    }
    corpus_dir = write_corpus(spark, tmp_path, texts)
    docs, doc_ids_per_stage = read_documents(spark, corpus_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == list(DOCUMENT_TYPES.items())
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_per_stage == [[1, 2, 5, 6, 7], [1, 2, 6, 7], [1, 2, 7], [1, 2, 7]]

    expected_texts = {
        1: generate_text(1, 60),
        2: generate_text(2, 60),
        7: f"{generate_text(7, 40)} [REDACTED] end",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    pieces = records(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))
    assert {
        piece["doc_id"]: np.frombuffer(piece["ids"], "<u4").tolist() for piece in pieces
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }
    assert len({piece["sequence_id"] for piece in pieces}) == 1


def test_all_stages_handle_unlabelled_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        {doc_id: (text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)},
    )
    docs = read_documents(spark, corpus_dir)
    docs = docs.union(docs).unionByName(
        create_docs_df(spark, [(None, "no id")]), allowMissingColumns=True
    )
    docs = add_conflicting_columns(
        docs,
        "score",
        "fingerprint",
        "row",
        "item_id",
        "secrets",
        "ids",
        "sequence_id",
        "a.b",
    )
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, corpus_dir), name)
    first_pieces = docs.where("piece = 0").orderBy("doc_id").collect()
    assert [piece.doc_id for piece in first_pieces] == [
        None,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
    ]


def test_run_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
