"""Tests that failed tasks leave no partial output and that batch sizes stay bounded."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.support import documents, generate_text
from triplint.llm.tasks import atomic_output, slices_by_size
from triplint.llm.warc import read_archives, resolve_revisits, write_archives


def test_slices_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(["aa", None, "bb", "c" * 9, "", "d"])
    assert [texts[row_slice].to_pylist() for row_slice in slices_by_size(texts, 4)] == [
        ["aa", None, "bb"],
        ["c" * 9],
        ["", "d"],
    ]


def test_atomic_output_never_exposes_partial_files(tmp_path):
    with pytest.raises(ConnectionError), atomic_output(
        f"file:{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError("the executor was lost")
    assert list(tmp_path.glob("[!.]*")) == []

    for content in (b"a first, longer attempt", b"whole"):
        with atomic_output(f"file:{tmp_path}/shard") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_archives_are_complete_after_task_retries(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor was lost")
            yield batch.slice(len(batch) // 2)

    texts = [generate_text(i % 7, 40) for i in range(40)]
    captures_df = documents(spark, texts).selectExpr(
        "doc_id AS page_id", "'' AS url", "binary(text) AS payload"
    )
    write_archives(
        captures_df.coalesce(2).mapInArrow(fail_on_first_attempt, captures_df.schema),
        str(tmp_path / "warc"),
    )
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "warc"))
    ).orderBy("page_id")
    assert [row.payload.decode() for row in resolved_df.collect()] == texts
