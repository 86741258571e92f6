"""Web archives: round trips, pushed filters, and files from other writers.

All pages, addresses and damaged records in here are made up for the tests.
"""

import gzip
import io
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    START,
    to_multiset,
    make_df,
    get_executed_plan,
    collect_records,
)
from touchloom.llm import warc, warc_source
from touchloom.llm.warc_records import (
    decode_body,
    digest,
    format_record,
    gzip_member,
    read_records,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"

GZIPPED_HTML = gzip.compress(b"<p>zipped</p>")
THIRD_PARTY_RECORDS = [
    format_record({"WARC-Type": "warcinfo", "WARC-Date": "someday"}, b"software: none"),
    b"WARC/1.0\r\nwarc-type:request\r\nX-Note: one\r\n  two\r\nX-Note: three\r\n"
    b"Content-Type: application/http\r\ncontent-length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
    format_record(
        {
            "WARC-Type": "response",
            "WARC-Date": "2024-02-01T00:00:00Z",
            "WARC-Target-URI": "https://a.invalid/x",
            "Content-Type": "application/http; msgtype=response",
        },
        b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (GZIPPED_HTML[:5], len(GZIPPED_HTML) - 5, GZIPPED_HTML[5:]),
    ),
]


@pytest.fixture(scope="module")
def foreign(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("other writers")
    (folder / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (folder / "whole.warc.gz").write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    (folder / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    for name in ("_unfinished.warc", "notes.txt"):
        (folder / name).write_bytes(b"no archive")
    (folder / "empty.warc").touch()
    return str(folder)


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large_html = "é😀 " * 500_000
    rows = [
        (5, "https://a.invalid/\r\nX: y", large_html),
        (3, None, large_html),
        (9, "u", NESTED_RECORD),
    ]
    rows += [
        (1, "u", None),
        (2, "u", ""),
        (None, "u", NESTED_RECORD),
        (9, "u", NESTED_RECORD),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGE_SCHEMA), "payload", "original"
    ).repartition(3)
    warc.archive_pages(pages, str(tmp_path), min_revisit_bytes=1, date=START)

    id_columns = map(warc.page_id_of, ["record_id", "refers_to"])
    df = warc.read_warc(spark, tmp_path.as_uri())
    assert to_multiset(
        df, *id_columns, "record_type", "target_uri", F.col("payload").cast("string")
    ) == to_multiset(
        [
            (5, 3, "revisit", "https://a.invalid/%0D%0AX: y", ""),
            (3, None, "response", "about:blank", large_html),
            *(
                (page_id, None, "response", "u", html or "")
                for page_id, _, html in rows[2:]
            ),
        ]
    )
    expected_metadata = [
        (START, 200, digest((html or "").encode())) for _, _, html in rows
    ]
    assert to_multiset(df, "date", "http_status", "payload_digest") == to_multiset(
        expected_metadata
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert decompressed.count(large_html.encode()) == 1


def test_reads_third_party_files(spark, foreign):
    df = warc.read_warc(spark, foreign)
    assert to_multiset(df, "record_type", "date", "http_status", "payload") == {
        ("warcinfo", None, None, b"software: none"): 3,
        ("request", None, None, b""): 3,
        ("response", START, 404, b"<p>zipped</p>"): 3,
    }
    assert ("one two, three",) in to_multiset(
        df.select(F.try_element_at("headers", F.lit("x-note")))
    )


@pytest.mark.parametrize(
    ("condition", "expected"),
    {
        "record_type IN ('request', 'warcinfo') AND content_length > 14": {
            ("request",): 3
        },
        "target_uri LIKE 'https:%' AND file LIKE '%.gz'": {("response",): 2},
        "NOT target_uri LIKE '%elsewhere%'": {("response",): 3},
        "target_uri IS NULL AND record_type <> 'request'": {("warcinfo",): 3},
        "date BETWEEN '2024-02-01T00:00:00Z' AND '2024-02-01T01:00:00+01:00'": {
            ("response",): 3
        },
        "date > '2024-02-01T00:00:00Z'": {},
        "http_status IN (404, 410)": {("response",): 3},
        "http_status IS NULL AND date IS NULL": {("request",): 3, ("warcinfo",): 3},
    }.items(),
)
def test_header_filters_are_pushed_down(spark, foreign, condition, expected):
    df = warc.read_warc(spark, foreign, where=condition)
    assert to_multiset(df, "record_type") == expected
    assert re.findall(r"Filter (.*)", get_executed_plan(df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]


def test_custom_header_columns_support_filter_pushdown(spark, foreign):
    df = warc.read_warc(spark, foreign, ["record_type", "x_note"], "x_note LIKE 'one%'")
    assert to_multiset(df) == {("request", "one two, three"): 3}
    assert "StartsWith(x_note#" not in get_executed_plan(df)


def test_filters_on_same_dataframe_are_independent(spark, foreign):
    df = warc.read_warc(spark, foreign, ["record_type"])
    requests, responses = (
        df.filter(F.col("record_type") == t) for t in ("request", "response")
    )
    assert to_multiset(requests.union(responses)) == {("request",): 3, ("response",): 3}
    assert df.count() == 9


def test_filtered_and_pruned_payloads_are_not_decompressed(spark, tmp_path):
    random_bytes = bytes(random.Random(1).choices(b"abcdefgh", k=200_000))
    corrupt_member = bytearray(
        gzip_member(format_record({"WARC-Type": "resource"}, random_bytes), 6)
    )
    corrupt_member[40_000:50_000] = b"\xff" * 10_000
    valid_member = gzip_member(format_record({"WARC-Type": "metadata"}, b"fine"), 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)

    filtered_df = warc.read_warc(
        spark, str(tmp_path), ["record_type", "payload"], "record_type < 'r'"
    )
    assert to_multiset(filtered_df) == to_multiset([("metadata", b"fine")])
    assert (
        len(collect_records(warc.read_warc(spark, str(tmp_path), ["record_type"]))) == 2
    )
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("columns", "status", "rows", "decoded"),
    [
        ("file string", 404, 3, 0),
        ("payload binary", 200, 0, 0),
        ("payload binary", 404, 3, 3),
    ],
)
def test_decodes_only_selected_http_bodies(
    spark, foreign, monkeypatch, columns, status, rows, decoded
):
    decoded_bodies = []
    monkeypatch.setattr(
        warc_source, "decode_body", lambda _, body: decoded_bodies.append(body) or body
    )
    schema = StructType.fromDDL(f"http_status int, {columns}")
    reader = warc_source.WarcReader({"path": foreign}, schema)
    assert reader.pushFilters([EqualTo(("http_status",), status)]) == []
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == rows
    )
    assert len(decoded_bodies) == decoded


@pytest.mark.parametrize(
    ("encoding", "body"),
    [
        ("gzip", gzip.compress(b"one ") + gzip.compress(b"page")),
        ("GZIP", gzip.compress(b"one page") + b"\r\n"),
        ("deflate", zlib.compress(b"one page")),
        ("deflate", zlib.compress(b"one page", wbits=-15)),
        ("gzip", b"one page"),
    ],
    ids=["members", "trailing bytes", "framed", "bare", "not as stated"],
)
def test_decode_body_returns_complete_content(encoding, body):
    assert decode_body({"content-encoding": encoding}, body) == b"one page"


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: gzip_member(record, 6)]
)
def test_truncated_file_raises_even_if_no_block_is_read(pack):
    with pytest.raises((ValueError, EOFError)):
        list(read_records(io.BytesIO(pack(THIRD_PARTY_RECORDS[2])[:-20])))


def test_files_are_rolled_over_and_packed_into_partitions(spark, tmp_path):
    input_df = spark.range(0, 200, numPartitions=2).select(
        F.lit(b"x" * 1000).alias("payload")
    )
    warc.write_warc(input_df, str(tmp_path), maxFileBytes=10_000, compressionLevel=0)
    file_sizes = [path.stat().st_size for path in Path(tmp_path).glob("*.warc")]
    assert len(file_sizes) > 20
    assert max(file_sizes) < 12_000

    df = (
        spark.read.format("warc")
        .option("maxPartitionBytes", 50_000)
        .load(str(tmp_path))
    )
    rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 200
    assert 5 <= len(rows_per_partition) < len(file_sizes) / 2
