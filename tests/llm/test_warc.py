import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from arrcast.llm import queries
from arrcast.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from arrcast.llm.warc import read_archives, write_archives
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def build_expected_records(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, _, content in pages
            if (content or "") == (html or "") and other_id is not None
        ]
        original_id = (
            max(duplicate_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return sort_rows(records)


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, many_tasks, min_revisit_bytes):
    pages = [
        (
            1,
            "http://a.org/x y\r\nWARC-Type: revisit",
            "<p>\r\n\r\nWARC/1.1\r\n\r\né😀\x00</p>",
        ),
        (2, None, None),
        (3, "", ""),
        (4, "http://a.org/long", generate_text(4, 200_000)),
        *[(5, "http://a.org/", "repeated row")] * 2,
        (None, "http://a.org/", "repeated row"),
        *[(None, None, "no id at all")] * 2,
        *(
            (page_id, f"http://b.org/{page_id}", f"page {min(page_id, 60)}")
            for page_id in range(10, 100)
        ),
    ]
    pages_df = add_conflicting_columns(
        create_small_df(spark, pages, PAGE_SCHEMA), "payload", "digest", "original"
    )
    write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes, archive_bytes=3000
    )
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        build_capture_index(records_df), *COLUMNS
    ) == build_expected_records(pages, min_revisit_bytes)

    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert [records_by_id[page_id].payload.decode() for page_id in (1, 4)] == [
        pages[0][2],
        pages[3][2],
    ]
    assert [records_by_id[page_id].url for page_id in (1, 2, 3)] == [
        "http://a.org/x%20y%0D%0AWARC-Type:%20revisit",
        None,
        "",
    ]
    assert len(list(tmp_path.glob("*.warc.gz"))) > 8


def test_records_follow_warc_format_and_support_random_access(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    pages_df = create_small_df(
        spark,
        [(1, "http://a.org/1", "same"), (2, "http://a.org/2", "same")],
        PAGE_SCHEMA,
    )
    write_archives(
        pages_df, str(tmp_path), F.lit(datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    )
    records = read_archives(spark, str(tmp_path)).orderBy("page_id").collect()
    revisit, response = (
        gzip.decompress(
            (tmp_path / row.file).read_bytes()[row.offset :][: row.length]
        ).decode()
        for row in records
    )
    header, block = response.removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and header.endswith(
        f"Content-Length: {len(block)}"
    )
    assert (
        "WARC-Date: 2024-05-06T07:08:09Z" in header
        and block.endswith("\r\n\r\nsame")
        and "same" not in revisit
    )
    assert (
        re.search("WARC-Refers-To: (.*)", revisit)[1]
        == re.search("WARC-Record-ID: (.*)", response)[1]
    )

    archive_path = tmp_path / records[0].file
    archive_path.write_bytes(archive_path.read_bytes()[:-3])
    with pytest.raises(PythonException, match="bytes of whole records"):
        read_archives(spark, str(tmp_path)).count()


def test_url_key_canonicalizes_to_surt_form(spark):
    expected_keys = {
        "http://www.a.example.org/x?b&a#top": "org,example,a)/x?a&b",
        "HTTPS://me@A.example.org:443/X": "org,example,a)/x",
        "http://example.org:8080": "org,example:8080)/",
        "example.org/@home?": "org,example)/@home",
        None: ")/",
    }
    urls_df = create_small_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_index_matches_global_sort_when_skewed_url_spans_partitions(spark):
    captures_df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "if(id % 50 = 0, NULL, id % 700) AS page_id",
        "if(id % 31 = 0, NULL, 'http://h' || if(id % 3 = 0, 0, hash(id % 400)) || '.org') AS url",
        "if(id % 41 = 0, NULL, timestamp_seconds(hash(id) % 9)) AS captured_at",
    )
    index_df = build_capture_index(
        add_conflicting_columns(captures_df, "part", "serial", "url_key"),
        captures_per_merge=200,
    )
    actual = index_df.orderBy("index_position").collect()
    expected = (
        captures_df.select(url_key("url").alias("key"), "captured_at", "page_id")
        .orderBy(1, 2, 3)
        .collect()
    )
    assert [(row.url_key, row.captured_at, row.page_id) for row in actual] == list(
        map(tuple, expected)
    )
    capture_counts = Counter()
    for position, row in enumerate(actual):
        assert (row.index_position, row.capture_number, row.part) == (
            position,
            capture_counts[row.url_key],
            "part",
        )
        capture_counts[row.url_key] += 1


def test_empty_input_returns_empty_index(spark, tmp_path):
    write_archives(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert build_capture_index(read_archives(spark, str(tmp_path))).collect() == []


def test_archived_pages_query_on_sample_corpus(spark, larger_source_dir, sample_rows):
    expected = build_expected_records(sample_rows("pages", "page_id", "url", "html"))
    assert (
        collect_sorted_tuples(
            queries.archived_pages(spark, larger_source_dir), *COLUMNS
        )
        == expected
    )
