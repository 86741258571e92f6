"""Tests for the outputs, reports and idempotency of batch jobs that make no model calls."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    activities,
    make_activity,
    timestamp_at,
    to_multiset,
    event,
    collect_records,
    stopping_before,
)
from touchloom import schemas
from touchloom.operators.events import decode, filter_quarantined
from touchloom.plans import ingest, publish
from touchloom.queries.events import repair_quarantined_events, replay_touchpoints
from touchloom.sources.dataset import Dataset
from touchloom.sources.streams import (
    OVERSIZED_PAYLOAD_SCHEMA,
    FolderStream,
    LimitedStream,
)
from touchloom.sources.tables import read_table


@pytest.fixture
def data(spark, odd_folder):
    return Dataset(spark, odd_folder)


@pytest.fixture
def stream(spark, tmp_path):
    return FolderStream(spark, f"{tmp_path}/stream")


def published(stream: FolderStream) -> list[dict]:
    return [json.loads(row["payload"]) for row in collect_records(stream.read())]


def read_json_lines(folder: Path) -> list[dict]:
    lines = (
        line for path in folder.glob("part-*") for line in path.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_ingest_reconciles_row_counts_and_is_idempotent(spark, data, stream, tmp_path):
    for _ in range(2):
        report = ingest.ingest(data.activities(), stream, f"{tmp_path}/rejected", "run")
    rejected_df = read_table(spark, f"{tmp_path}/rejected", schemas.REJECTED_ACTIVITY)
    assert report.read == {
        channel: n
        for (channel,), n in to_multiset(data.activities(), "channel").items()
    }
    assert (report.published, report.rejected) == (
        len(published(stream)),
        rejected_df.count(),
    )
    assert {tuple(event) for event in published(stream)} == {schemas.TOUCHPOINT_KEYS}


def test_rerun_report_counts_committed_rows_not_input_rows(spark, stream, tmp_path):
    rows = [make_activity(f"a{n}", ("c1", "Ada") if n % 3 else None) for n in range(9)]
    for export in (rows[:3], rows):
        report = ingest.ingest(
            activities(spark, *export), stream, f"{tmp_path}/rejected", "run"
        )
        assert (report.read["email"], report.published, report.rejected) == (3, 2, 1)
    assert len(published(stream)) == 2


def test_oversized_event_is_quarantined_intact_and_counted(spark, stream, tmp_path):
    fields = dict(
        zip(schemas.TOUCHPOINT_KEYS, ["2/1/2024 1:00:00 AM", "c", None, None, "é" * 9])
    )
    max_size_payload = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    limited_stream = LimitedStream(
        stream, len(max_size_payload.encode()), f"{tmp_path}/large"
    )
    export_df = activities(
        spark,
        *(make_activity("a", ("c", None), "é" * 9 + suffix) for suffix in ("", "!")),
    )
    for _ in range(2):
        report = ingest.ingest(
            export_df, limited_stream, f"{tmp_path}/rejected", "run", timestamp_at(60)
        )
        assert (report.read["email"], report.published, report.oversized) == (2, 1, 1)
    assert to_multiset(stream.read(), "payload") == to_multiset(
        [(max_size_payload.encode(),)]
    )
    oversized_payload = max_size_payload.replace('é"', 'é!"').encode()
    oversized_df = read_table(
        spark, limited_stream.oversized_folder, OVERSIZED_PAYLOAD_SCHEMA
    )
    assert to_multiset(oversized_df) == to_multiset(
        [(oversized_payload, len(oversized_payload), "too_large")]
    )


def test_sample_event_repairs_match_reference_parser(spark, sample_folder):
    expected = []
    for name in schemas.STREAMS:
        for row in collect_records(
            Dataset(spark, sample_folder).read(f"{name}_events").distinct()
        ):
            try:
                parsed = json.loads(row["payload"].decode())
            except ValueError:
                parsed = None
            if isinstance(parsed, dict) and parsed.get("customerId") is not None:
                continue
            unwrapped = (
                parsed[0] if isinstance(parsed, list) and len(parsed) == 1 else parsed
            )
            fields = (
                {k.lower(): v for k, v in unwrapped.items()}
                if isinstance(unwrapped, dict)
                else {}
            )
            if fields.get("customerid") is None:
                expected.append((name, row["event_id"], "unrepaired", None, None))
            else:
                outcome = "key_case" if unwrapped is parsed else "unwrapped"
                texts = fields.get("description"), fields.get("generatedtext")
                expected.append((name, row["event_id"], outcome, *texts))
    result = repair_quarantined_events(spark, sample_folder)
    columns = "stream_name", "event_id", "outcome", "description", "generatedtext"
    assert to_multiset(result, *columns) == to_multiset(expected)
    assert len(to_multiset(result, "outcome")) > 1


def test_triage_routes_each_row_to_exactly_one_table(data, tmp_path):
    accepted_df, rejected_df = ingest.triage(
        data.activities(), f"{tmp_path}/a", f"{tmp_path}/r", "run"
    )
    key = "channel", "activityid", "versionnumber"
    assert to_multiset(accepted_df, *key) + to_multiset(
        rejected_df, *key
    ) == to_multiset(data.activities(), *key)


def test_merge_does_not_overwrite_newer_version(spark, tmp_path):
    old_df = activities(
        spark,
        make_activity("a", ("C1", "Ada"), "old"),
        make_activity("b", ("c2", "Sam"), "b"),
    )
    new_df = activities(spark, make_activity("a", None, None, version=2))
    ingest.merge_export(new_df, str(tmp_path), "one")
    with stopping_before("-two"):
        ingest.merge_export(old_df, str(tmp_path), "two")
    for run_id in ("two", "three"):
        merged_df = ingest.merge_export(old_df, str(tmp_path), run_id)
        assert to_multiset(
            merged_df, "activityid", "versionnumber", "customerid", "description"
        ) == to_multiset([("a", 2, None, None), ("b", 1, "c2", "b")])


def test_incremental_ingest_publishes_each_change_once(spark, stream, tmp_path):
    ada = ("c1", "Ada")
    rows = [make_activity(name, ada, name) for name in ("same", "edited", "unlinked")]

    def run(run_id: str):
        changes = ingest.ingest_changes(
            activities(spark, *rows), stream, str(tmp_path), run_id
        )
        return {
            row["activityid"]: row["change_kind"] for row in collect_records(changes)
        }

    assert set(run("one").values()) == {"new"}
    rows += [
        make_activity("same", ("{C1}", "Ada"), "<b>same</b>", version=2),
        make_activity("edited", ada, "edit", version=2),
        make_activity("unlinked", None, "unlinked", version=2),
    ]
    for stage in ("/stream/", "/receipts/"):
        with stopping_before(stage):
            run("two")
    assert run("three") == {}
    assert run("two") == {"edited": "changed", "unlinked": "withdrawn"}
    descriptions = sorted(event["description"] for event in published(stream))
    assert descriptions == ["edit", "edited", "same", "unlinked"]


@pytest.mark.parametrize("folder", ["odd_folder", "sample_folder"])
def test_replayed_events_match_landed_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    replayed_df = replay_touchpoints(spark, folder)
    payloads = [json.loads(row["payload"]) for row in collect_records(replayed_df)]
    landed_rows = to_multiset(Dataset(spark, folder).touchpoints())
    assert (
        to_multiset(replayed_df.drop("payload")) == to_multiset(payloads) == landed_rows
    )


def test_every_saved_chat_call_is_published_or_rejected(spark, data, stream, tmp_path):
    chats = data.read("chat_responses")
    images = data.read("image_responses")
    feedback_df = publish.publish_saved_feedback(
        chats, images, stream, f"{tmp_path}/aside", "run"
    )
    rejected_df = read_table(spark, f"{tmp_path}/aside", publish.INCOMPLETE_CALL_SCHEMA)
    assert to_multiset(published(stream)) == to_multiset(feedback_df.drop("call_id"))
    assert to_multiset(feedback_df, "call_id") + to_multiset(
        rejected_df, "call_id"
    ) == to_multiset(chats.distinct(), "call_id")
    assert set(to_multiset(rejected_df, "reject_reason")) == {
        ("no_name",),
        ("no_summary",),
        ("no_image",),
    }


def test_batches_are_written_in_send_order_within_size_limit(
    data, tmp_path, as_on_a_cluster
):
    events = data.read("touchpoint_events")
    batched_df = publish.write_batches(events, str(tmp_path), "run", max_bytes=600)
    assert to_multiset(batched_df, *events.columns) == to_multiset(events.distinct())

    part_files = sorted((tmp_path / "batches").glob("*/part-*"))
    written_rows = [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    sort_keys = [
        (row["shard_id"], row["enqueued_at"], row["event_id"]) for row in written_rows
    ]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)
    batch_bytes = defaultdict(int)
    for row in written_rows:
        batch_bytes[row["shard_id"], row["batch_no"]] += len(row["payload"])
    assert max(batch_bytes.values()) <= 600


def test_single_batch_audit_counts_sent_and_dropped_separately(data):
    audit_df, counts = publish.audit_single_batch(data.read("touchpoint_events"), 600)
    assert to_multiset(audit_df, "is_sent") == {
        (True,): counts["sent"],
        (False,): counts["dropped"],
    }
