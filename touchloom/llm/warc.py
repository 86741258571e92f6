"""Read WARC web archives and write pages to them with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm.warc_source import COLUMNS, WarcSource
from touchloom.operators.lookup import LookupTable
from touchloom.session import max_partition_bytes

_PAGE_URN = "<urn:page:%d>"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read the given ``columns`` from the WARC records under ``path`` that match ``where``.

    Any header can be selected as a column by replacing '-' with '_' in its name. Comparisons in
    ``where`` are pushed down: ``file`` is checked before opening a file, headers and ``date``
    before reading a record's block, and ``http_status`` before decoding its body. Data is only read
    or decoded if a column needs it. An HTTP record's payload is its decoded body, with no size
    limit. Missing headers are null, a directory with no archives returns no rows, and a corrupt
    file raises an error.
    """
    register(spark)
    options = {
        "maxPartitionBytes": max_partition_bytes(spark),
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    schema = ", ".join(f"{name} {COLUMNS.get(name, 'string')}" for name in columns)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .filter(where)
    )
    # Spark 4.1 keeps one reader per loaded DataFrame, so a filter pushed down by one use would
    # apply to all of them. A nondeterministic predicate blocks pushdown of any later filters.
    return records.filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append one record per row to the directory ``path``, in parallel and without a shuffle.

    Accepts any of the data source's columns and ignores the rest. A null payload is written as
    empty. If ``http_status`` is set, the payload is wrapped in an HTTP response.
    """
    register(records.sparkSession)
    output_df = records.select(*(name for name in COLUMNS if name in records.columns))
    output_df.write.format("warc").options(**options).mode("append").save(path)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``pages(page_id, url, html)``. ``date`` defaults to now.

    Pages with identical HTML of at least ``min_revisit_bytes`` in UTF-8 are deduplicated: the
    smallest id is written as a 'response', and the rest as 'revisit' records that refer to it and
    have no payload. Null HTML is treated as empty, and a null URL becomes 'about:blank'. A page
    with a null id is always a response. Duplicate rows produce duplicate records, and other columns
    are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    can_revisit = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    # Deduplicate on SHA-256: the SHA-1 used in WARC digests is vulnerable to collision attacks.
    pages = pages.withColumn(
        "content", F.when(can_revisit, F.unhex(F.sha2("payload", 256)))
    )
    originals = (
        pages.filter(can_revisit)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    is_revisit = F.coalesce(F.col("original") < F.col("page_id"), F.lit(False))
    digest = F.concat(F.lit("sha1:"), sha1_base32("payload"))
    revisit_headers = F.create_map(F.lit("WARC-Profile"), F.lit(_REVISIT_PROFILE))
    records = (
        LookupTable(originals, ["content"])
        .join(pages)
        .select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(F.col("page_id")).alias("record_id"),
            F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
            F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias(
                "target_uri"
            ),
            F.lit(date or datetime.now(UTC)).alias("date"),
            F.when(is_revisit, digest).alias("payload_digest"),
            F.when(is_revisit, revisit_headers).alias("headers"),
            F.lit(200).alias("http_status"),
            F.create_map(F.lit("Content-Type"), F.lit(_HTML_CONTENT_TYPE)).alias(
                "http_headers"
            ),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
    )
    write_warc(records, path)


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`archive_pages`, or return null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def sha1_base32(data: Column | str) -> Column:
    """Return the base32 SHA-1 of binary data, as in WARC digests but without the 'sha1:' prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    # Wrap the hash in a single-element array so that it is computed only once.
    return F.translate(
        F.transform(F.array(F.sha1(data)), hex_to_base32)[0], _SPARK_BASE32, _BASE32
    )


def _record_id(page_id: Column) -> Column:
    return F.when(page_id.isNotNull(), F.format_string(_PAGE_URN, page_id))
