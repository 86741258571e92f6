"""Tests for tables, streams, exports and shared folders."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import START, to_multiset, make_df, stopping_before
from touchloom import schemas
from touchloom.session import scratch_folder, shared_folder
from touchloom.sources import streams
from touchloom.sources.dataset import Dataset
from touchloom.sources.exports import FORMATS, read_exports, watch_exports
from touchloom.sources.tables import KeyedTable, Table, read_table

KEY_VERSION_SCHEMA = "key string, version int"


def test_append_is_idempotent_per_label_and_replace_supersedes_earlier_loads(
    spark, tmp_path
):
    table = Table(
        spark, f"{tmp_path}/table", KEY_VERSION_SCHEMA, partition_by=["version"]
    )
    assert table.read().dtypes == [("key", "string"), ("version", "int")]
    assert table.read().isEmpty()
    for label, rows in [
        ("a", [("x", 1)]),
        ("a", [("y", 1)]),
        ("none", []),
        ("b", [("x", None)]),
    ]:
        table.append(make_df(spark, rows, KEY_VERSION_SCHEMA), label)
    assert to_multiset(table.read()) == to_multiset([("x", 1), ("x", None)])
    table.append(make_df(spark, [], KEY_VERSION_SCHEMA), "none-again")
    assert to_multiset(
        read_table(spark, table.folder, KEY_VERSION_SCHEMA)
    ) == to_multiset(table.read())

    table.replace(table.read().filter("version = 1"), "c")
    table.append(make_df(spark, [("y", 1)], KEY_VERSION_SCHEMA), "a")
    assert to_multiset(
        read_table(spark, table.folder, KEY_VERSION_SCHEMA)
    ) == to_multiset([("x", 1)])
    assert to_multiset(
        spark.read.parquet(table.folder), "key", "version"
    ) == to_multiset([("x", 1)])
    assert (to_multiset(table.read_load("b")), table.counts("b")) == (
        to_multiset([("x", None)]),
        {"rows": 1},
    )


def test_small_loads_are_compacted_and_sorted(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VERSION_SCHEMA, sort_by=["key"], fold_at=3)
    loads = [
        [(f"k{(7 * version + offset) % 10}", version) for offset in (5, 0)]
        for version in range(10)
    ]
    for label, rows in [*enumerate(loads), (0, loads[1])]:
        table.append(make_df(spark, rows, KEY_VERSION_SCHEMA).coalesce(1), str(label))
    assert len(list(tmp_path.glob("load=*"))) == 2
    assert to_multiset(table.read()) == to_multiset(
        spark.read.parquet(str(tmp_path)), "key", "version"
    )
    assert to_multiset(table.read()) == to_multiset(sum(loads, []))
    for part_file in tmp_path.glob("load=*/part-*"):
        keys = pq.ParquetFile(part_file).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_crash_before_retiring_old_loads_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), KEY_VERSION_SCHEMA)
    table.append(make_df(spark, [("x", 1)], KEY_VERSION_SCHEMA), "a")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_retire", lambda self: None)
        table.replace(make_df(spark, [("x", 2)], KEY_VERSION_SCHEMA), "b")
    assert to_multiset(table.read()) == to_multiset([("x", 2)])
    table.replace(make_df(spark, [("x", 2)], KEY_VERSION_SCHEMA), "b")
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", KEY_VERSION_SCHEMA)
    table.append(make_df(spark, [("x", 1)], KEY_VERSION_SCHEMA), "a")
    with stopping_before("/table/"):
        table.append(make_df(spark, [("y", 2)], KEY_VERSION_SCHEMA), "b")
    assert table.read().count() == spark.read.parquet(table.folder).count() == 1
    table.append(make_df(spark, [("y", 2)], KEY_VERSION_SCHEMA), "b")
    assert table.read().count() == 2


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path), KEY_VERSION_SCHEMA).append(
            make_df(spark, [], KEY_VERSION_SCHEMA), "../elsewhere"
        )


def test_read_table_raises_on_missing_column_or_path(spark, odd_folder, tmp_path):
    with pytest.raises(schemas.MissingColumnError, match="generatedtext"):
        read_table(
            spark,
            Dataset(spark, odd_folder).location("chat_responses"),
            schemas.FEEDBACK,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, f"{tmp_path}/nothing", KEY_VERSION_SCHEMA)


def test_upsert_keeps_latest_version_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VERSION_SCHEMA,
        ["key"],
        newest=["version"],
        max_loads=2,
    )
    loads = [
        [("x", 5), (None, None)],
        [("x", 2), (None, 1)],
        [("y", 1)],
        [("x", 4), ("y", 3)],
    ]
    for label, rows in enumerate(loads):
        table.upsert(make_df(spark, rows, KEY_VERSION_SCHEMA), str(label))
    table.upsert(make_df(spark, [("z", 9)], KEY_VERSION_SCHEMA), "1")
    assert to_multiset(table.read()) == to_multiset([("x", 5), (None, 1), ("y", 3)])
    assert len(table.changes.live_loads()) == 2
    with pytest.raises(ValueError, match="keyed table"):
        read_table(spark, str(tmp_path), KEY_VERSION_SCHEMA)


def test_deleted_key_can_be_reinserted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VERSION_SCHEMA, ["key"])
    table.upsert(make_df(spark, [("x", 5), ("y", 5)], KEY_VERSION_SCHEMA), "a")
    table.upsert(
        make_df(spark, [("y", 1)], KEY_VERSION_SCHEMA),
        "b",
        remove=make_df(spark, [("x",)], "key string"),
    )
    assert to_multiset(table.read()) == to_multiset([("y", 1)])
    table.upsert(make_df(spark, [("x", 0)], KEY_VERSION_SCHEMA), "c")
    assert to_multiset(table.read()) == to_multiset([("x", 0), ("y", 1)])


def test_event_ids_are_unique_across_published_batches(spark, tmp_path):
    stream = streams.open_stream(spark, f"{tmp_path}/stream")
    events = spark.range(0, 50, numPartitions=3).select(F.lit(b"same").alias("payload"))
    for label, batch in [
        ("a", events),
        ("empty", events.limit(0)),
        ("b", events),
        ("a", events),
    ]:
        stream.publish(batch, label)
    assert sorted(to_multiset(stream.read(), "event_id").values()) == [1] * 100


def test_kafka_url_parsing_and_record_conversion(spark):
    stream = streams.open_stream(spark, "kafka://broker.invalid:9093/touchpoints")
    assert stream.topic == "touchpoints"
    assert stream.options == {"kafka.bootstrap.servers": "broker.invalid:9093"}
    with pytest.raises(ValueError, match="topic"):
        streams.open_stream(spark, "kafka://broker.invalid:9093")

    outgoing = streams.to_kafka_records(
        make_df(spark, [(b"{}", 3)], "payload binary, n int"), "run"
    )
    assert to_multiset(outgoing) == to_multiset(
        [(b"{}", [("n", b"3"), ("label", b"run")])]
    )
    incoming = make_df(
        spark,
        [(0, 5, START, b"{}"), (1, 5, START, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    expected = [(5, 0, START, b"{}"), (2**48 + 5, 1, START, b"")]
    assert to_multiset(streams.from_kafka_records(incoming)) == to_multiset(expected)


@pytest.mark.parametrize("file_format", FORMATS)
def test_exports_allow_extra_columns_and_reject_missing_columns(
    spark, odd_folder, tmp_path, file_format
):
    tasks = Dataset(spark, odd_folder).read("crm_tasks")
    variants = {
        "wide": tasks.withColumn("owner", F.lit("x")),
        "narrow": tasks.drop("description"),
    }
    for name, df in variants.items():
        df.write.format(file_format).save(f"{tmp_path}/{name}")

    wide_export = read_exports(spark, {"task": f"{tmp_path}/wide"}, file_format)
    assert to_multiset(wide_export.drop("channel")) == to_multiset(tasks)
    for reader in (read_exports, watch_exports):
        with pytest.raises(schemas.MissingColumnError, match="description"):
            reader(spark, {"task": f"{tmp_path}/narrow"}, file_format)


def test_scratch_folders_are_unique_and_under_configured_folder(spark):
    configured_folder = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(
        spark
    )
    assert configured_folder in scratch_folder(spark, "a") != scratch_folder(spark, "a")


def make_stub_session(
    master: str, conf: dict, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    """Build a minimal SparkSession stub for testing ``shared_folder``."""
    checkpoint_dirs = [checkpoint_dir]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_config_overrides_existing_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://nn/shared"}, "file:/tmp/own"
    )
    assert shared_folder(cluster_session) == "hdfs://nn/shared"


def test_only_local_session_falls_back_to_temp_folder():
    assert "touchloom-" in shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))
