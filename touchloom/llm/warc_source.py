"""A Spark data source for WARC files on any file system supported by PyArrow."""

import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchloom.llm.warc_records import (
    Headers,
    decode_body,
    digest,
    format_http,
    format_record,
    gzip_member,
    read_records,
    split_http,
)
from touchloom.sources.files import resolve_arrow_path

# String columns that map directly to a WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "date": "timestamp",
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_UNPUSHABLE_COLUMNS = {"headers", "http_headers", "payload"}
_TESTS = {
    api.EqualTo: lambda value, operand: value == operand,
    api.In: lambda value, operand: value in operand,
    api.GreaterThan: lambda value, operand: value > operand,
    api.GreaterThanOrEqual: lambda value, operand: value >= operand,
    api.LessThan: lambda value, operand: value < operand,
    api.LessThanOrEqual: lambda value, operand: value <= operand,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: lambda value, operand: operand in value,
}
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024


class WarcSource(api.DataSource):
    """The ``warc`` data source: one row per record, with any subset of ``COLUMNS``.

    On read, ``path`` is a file or a directory to scan for ``*.warc`` and ``*.warc.gz`` files. Any
    extra string column, such as ``warc_ip_address``, is read from the header of the same name.
    Files are packed, unsplit, into partitions of up to ``maxPartitionBytes``. That limit is lowered
    if it would yield fewer than ``minPartitions``. On write, ``compressionLevel`` sets the gzip
    level (0 for uncompressed), and output rolls over to a new file after ``maxFileBytes``.

    Spark 4.1 applies the most recently pushed filters to every use of a loaded DataFrame. Reload
    for each filter, or use :func:`touchloom.llm.warc.read_warc`, which works around this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives can only be appended to")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Parses each record only as far as the pushed filters and selected columns require: first the
    headers, then the block with the HTTP status, and finally the decoded payload."""

    def __init__(self, options: dict, schema: StructType):
        extra_columns = (name for name in schema.names if name not in COLUMNS)
        self.further_headers = {
            name: name.lower().replace("_", "-") for name in extra_columns
        }
        self.path = options["path"]
        self.schema = to_arrow_schema(schema)
        self.filters = []
        self.max_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self.min_partitions = int(options.get("minPartitions", 1))

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.filters = [predicate for predicate in filters if _is_pushable(predicate)]
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        file_filters = [f for f in self.filters if _filter_column(f) == "file"]
        archives = [
            archive
            for archive in _list_archives(*resolve_arrow_path(self.path))
            if all(_evaluate_filter(f, archive.path) for f in file_filters)
        ]
        limit = min(
            self.max_bytes,
            sum(archive.size for archive in archives) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for archive in sorted(
            archives, key=lambda archive: (-archive.size, archive.path)
        ):
            if groups[-1] and group_bytes + archive.size > limit:
                groups.append([])
                group_bytes = 0
            groups[-1].append(archive.path)
            group_bytes += archive.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        column_filters = [(f, _filter_column(f)) for f in self.filters]
        header_filters = [
            (f, column) for f, column in column_filters if column != "http_status"
        ]
        status_filters = [f for f, column in column_filters if column == "http_status"]
        needs_payload = "payload" in self.schema.names
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with io.BufferedReader(
            resolve_arrow_path(self.path)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(key)
                        for column, key in self.further_headers.items()
                    }
                    row |= _header_values(headers) | {"file": path}
                    if not all(
                        _evaluate_filter(f, row[column]) for f, column in header_filters
                    ):
                        continue
                    if needs_block:
                        status, http_headers, body = _split_block(
                            row["content_type"], read_block()
                        )
                        if not all(_evaluate_filter(f, status) for f in status_filters):
                            continue
                        row |= {"http_status": status, "http_headers": http_headers}
                        if needs_payload:
                            row["payload"] = decode_body(http_headers or {}, body)
                    yield row
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes to hidden staging files and renames them when the job commits.

    This keeps output from failed or duplicate task attempts invisible to readers.
    """

    def __init__(self, options: dict):
        self.path = options["path"]
        self.level = int(options.get("compressionLevel", 6))
        self.max_bytes = int(options.get("maxFileBytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, directory = resolve_arrow_path(self.path)
        filesystem.create_dir(directory)
        chunks = (
            chunk for batch in iterator for chunk in pa.table(batch).to_batches(256)
        )
        records = (_row_to_record(row) for chunk in chunks for row in chunk.to_pylist())
        if self.level:
            records = (gzip_member(record, self.level) for record in records)
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}")
            with filesystem.open_output_stream(
                f"{directory}/_{names[-1]}", None, 1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.max_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, directory = resolve_arrow_path(self.path)
        filesystem.create_dir(directory)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{directory}/_{name}", f"{directory}/{name}")


def _list_archives(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    if (info := filesystem.get_file_info(path)).is_file:
        return [info]
    return [
        info
        for info in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if info.is_file
        and info.path.endswith((".warc", ".warc.gz"))
        and not any(
            part[0] in "_." for part in posixpath.relpath(info.path, path).split("/")
        )
    ]


def _filter_column(expr: api.Filter) -> str:
    return (
        _filter_column(expr.child)
        if isinstance(expr, api.Not)
        else ".".join(expr.attribute)
    )


def _is_pushable(expr: api.Filter) -> bool:
    if isinstance(expr, api.Not):
        return _is_pushable(expr.child)
    if isinstance(expr, api.In) and None in expr.value:
        return False
    is_supported = isinstance(expr, (api.IsNull, api.IsNotNull, *_TESTS))
    return is_supported and _filter_column(expr) not in _UNPUSHABLE_COLUMNS


def _evaluate_filter(
    expr: api.Filter, value: str | int | datetime | None
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with null returns None."""
    if isinstance(expr, api.Not):
        result = _evaluate_filter(expr.child, value)
        return None if result is None else not result
    if isinstance(expr, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(expr, api.IsNull)
    return None if value is None else _TESTS[type(expr)](value, expr.value)


def _header_values(headers: Headers) -> dict:
    values = {
        column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()
    }
    date = _parse_timestamp(headers.get("warc-date", ""))
    length = int(headers["content-length"])
    return values | {"date": date, "content_length": length, "headers": headers}


def _parse_timestamp(text: str) -> datetime | None:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Return None if invalid."""
    try:
        date = datetime.fromisoformat(text)
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _split_block(
    media_type: str | None, block: bytes
) -> tuple[int | None, Headers | None, bytes]:
    is_http = (media_type or "").lower().startswith("application/http")
    return split_http(block) if is_http else (None, None, block)


def _row_to_record(row: dict) -> bytes:
    """Serialize a row as a WARC record, filling in any missing required headers."""
    block = payload = row.get("payload") or b""
    content_type = "application/octet-stream"
    if row.get("http_status") is not None:
        block = (
            format_http(row["http_status"], dict(row.get("http_headers") or ()))
            + payload
        )
        content_type = "application/http;msgtype=response"
    defaults = {
        "record_type": "resource" if row.get("http_status") is None else "response",
        "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
        "content_type": content_type,
        "payload_digest": row.get("payload_digest") or digest(payload),
    }
    headers = {
        name: row.get(key) or defaults.get(key) for key, name in HEADER_COLUMNS.items()
    }
    date = (row.get("date") or datetime.now(UTC)).astimezone(UTC)
    headers["WARC-Date"] = date.isoformat().replace("+00:00", "Z")
    headers["WARC-Block-Digest"] = digest(block)
    reserved = {"content-length", *map(str.lower, headers)}
    extra_headers = {
        k: v for k, v in row.get("headers") or () if k.lower() not in reserved
    }
    return format_record(headers | extra_headers, block)
