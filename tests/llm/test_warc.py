"""Round-trip tests for deduplicated WARC archives. All pages and URLs are synthetic."""

import gzip
import io

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support.results import assert_same_table, records
from triplint import InputError
from triplint.llm.warc import (
    PAGE_RECORDS_SQL,
    pages_to_captures,
    read_archives,
    resolve_revisits,
    warc_round_trip,
    write_archives,
)
from triplint.llm.warc_format import decode_captures
from triplint.operators import joins
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.session import session_setting

FORGED_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n" * 3
)


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 50, "x" * 99] * 2 + [FORGED_RECORD] * 200
    rows = [
        (page_id, "http://pages.example/", html)
        for page_id, html in enumerate(texts, -3)
    ]
    pages(spark, reversed(rows)).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        expected = connection.sql(PAGE_RECORDS_SQL).to_arrow_table()
    assert expected["record_type"].to_pylist().count("revisit") == 3 + 199
    assert_same_table(warc_round_trip(spark, str(tmp_path)), expected)


def test_edge_cases_round_trip_with_deduplicated_payloads(spark, tmp_path):
    html = "<p>shared</p>" * 10
    output_dir = tmp_path / "new folder"
    rows = [
        (None, None, html),
        (1, "http://a.example/é\r\nx: y", html),
        *[(2, "http://b.example/", html)] * 2,
    ]
    captures_df = add_conflicting_columns(
        pages_to_captures(pages(spark, rows)), "digest", "original", "size", "rows"
    )
    assert (
        sum(
            row.records
            for row in write_archives(captures_df, str(output_dir)).collect()
        )
        == 4
    )

    resolved_rows = records(
        resolve_revisits(read_archives(spark, str(output_dir))).orderBy("page_id")
    )
    assert [
        (row["page_id"], row["url"], row["refers_to"]) for row in resolved_rows
    ] == [
        (None, "about:blank", None),
        (1, "http://a.example/%C3%A9%0D%0Ax:%20y", None),
        *[(2, "http://b.example/", 1)] * 2,
    ]
    assert {row["payload"] for row in resolved_rows} == {html.encode()}
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(html.encode()) == 2
        and warc_bytes.count(b"identical-payload-digest") == 2
    )

    unmatched_revisits = resolve_revisits(
        read_archives(spark, str(output_dir)).where("page_id = 2")
    ).collect()
    assert [(row.payload, row.refers_to) for row in unmatched_revisits] == [
        (None, None)
    ] * 2
    with pytest.raises(InputError, match="already exists"):
        write_archives(captures_df, str(output_dir))


@pytest.mark.parametrize("hot_id", [None, 2])
def test_hot_key_is_distributed_when_revisits_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, hot_id
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    html = "<p>shared</p>" * 10
    output_dir = str(tmp_path / "archives")
    rows = [(0, None, html), (1, None, html), *[(hot_id, None, html)] * 640]
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        manifest = write_archives(
            pages_to_captures(pages(spark, rows).repartition(16)), output_dir
        ).collect()
        counts_df = (
            resolve_revisits(read_archives(spark, output_dir))
            .groupBy("page_id", "refers_to", "payload")
            .count()
        )
        actual = {
            row["page_id"]: (row["refers_to"], row["payload"].decode(), row["count"])
            for row in records(counts_df)
        }
    assert max(row.records for row in manifest) <= len(rows) / 2
    assert actual == {
        0: (None, html, 1),
        1: (0, html, 1),
        hot_id: (None if hot_id is None else 0, html, 640),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "damaged", [b"junk\r\n\r\n", b"WARC/1.0\r\nContent-Length: 99\r\n\r\ncut short"]
)
def test_corrupt_archive_raises_error_with_file_name(damaged):
    with pytest.raises(ValueError, match="broken.warc"):
        list(decode_captures(io.BytesIO(damaged), "broken.warc"))
