"""Check that streaming jobs give the same results despite out-of-order events and crashes."""

import json
import re
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    timestamp_at,
    to_multiset,
    collect_records,
    run_sql,
    stopping_before,
)
from touchloom import schemas
from touchloom.operators.activities import TOUCHPOINT_CONTENT_COLUMNS
from touchloom.queries import events_sql, ingest_sql, streams, streams_sql
from touchloom.sources.dataset import EXPORT_TABLES, Dataset
from touchloom.sources.exports import watch_exports
from touchloom.sources.streams import FolderStream
from touchloom.sources.tables import read_table
from touchloom.streaming import monitors
from touchloom.streaming.delay import track_feedback_delay
from touchloom.streaming.ingest import (
    VERSION_HEADERS_SCHEMA,
    VERSION_KEY,
    ingest_versions,
)

TOUCHPOINTS = "touchpoint_events"
FEEDBACK = "feedback_events"
REQUESTS = "feedback_requests"


class MicroBatchFeeder:
    """Feeds the edge-case tables, whose rows are out of time order, to a job in three batches."""

    def __init__(self, spark, source: str, folder):
        self.source = source
        self.work = f"{folder}/work"
        self.inbox = Dataset(spark, str(folder))
        self.tables = [TOUCHPOINTS, FEEDBACK, REQUESTS, *EXPORT_TABLES.values()]
        for table in self.tables:
            (folder / f"{table}.parquet").mkdir()

    def run(self, make_job, crash_at: str = "/table/"):
        """Restart the job for each batch, simulating one crash during the second batch."""
        for batch_id in range(3):
            for table in self.tables:
                batch = pq.read_table(f"{self.source}/{table}.parquet")[batch_id::3]
                pq.write_table(
                    batch, f"{self.inbox.location(table)}/{batch_id}.parquet"
                )
            if batch_id == 1:
                with stopping_before(crash_at):
                    make_job().drain()
            result = make_job().drain()
        return result

    def expect(self, statement: str):
        return to_multiset(run_sql(statement, self.source))

    def expect_quarantine(self, stream_name: str):
        quarantine_sql = (
            f"({events_sql.QUARANTINE_EVENTS}) WHERE stream_name = '{stream_name}'"
        )
        return self.expect(f"SELECT * EXCLUDE stream_name FROM {quarantine_sql}")


@pytest.fixture
def feed(spark, odd_folder, tmp_path):
    return MicroBatchFeeder(spark, odd_folder, tmp_path)


def test_rollup_matches_sql(feed):
    table = feed.run(
        lambda: monitors.track_rollup(feed.inbox.watch(TOUCHPOINTS), feed.work)
    )
    assert to_multiset(table) == feed.expect(streams_sql.STREAM_CUSTOMER_ROLLUP)


def test_volume_matches_sql(feed):
    event_streams = {
        name: feed.inbox.watch(f"{name}_events") for name in schemas.STREAMS
    }
    table = feed.run(lambda: monitors.track_volume(event_streams, feed.work))
    assert to_multiset(table) == feed.expect(streams_sql.STREAM_EVENT_VOLUME)


def test_hit_rate_matches_sql(spark, feed):
    requests = feed.inbox.watch(REQUESTS)
    feedback = Dataset(spark, feed.source).feedback()
    table = feed.run(lambda: monitors.track_hit_rate(requests, feedback, feed.work))
    assert to_multiset(table) == feed.expect(streams_sql.STREAM_REQUEST_HIT_RATE)


def test_feedback_delay_matches_sql(feed):
    touchpoints = feed.inbox.watch(TOUCHPOINTS)
    feedback = feed.inbox.watch(FEEDBACK)
    table = feed.run(lambda: track_feedback_delay(touchpoints, feedback, feed.work))
    assert to_multiset(table) == feed.expect(streams_sql.STREAM_FEEDBACK_DELAY)


def test_each_activity_version_is_published_or_rejected_exactly_once(spark, feed):
    stream = FolderStream(spark, f"{feed.work}/stream")
    rejected = feed.run(
        lambda: ingest_versions(
            watch_exports(spark, feed.inbox.exports()), stream, feed.work
        ),
        crash_at="/stream/",
    )
    assert to_multiset(rejected) == feed.expect(
        f"SELECT DISTINCT * FROM ({ingest_sql.REJECT_ACTIVITIES})"
    )

    published = []
    for row in collect_records(stream.read(VERSION_HEADERS_SCHEMA)):
        entry_time, *content = json.loads(row["payload"]).values()
        entry_timestamp = datetime.strptime(entry_time, "%m/%d/%Y %I:%M:%S %p").replace(
            tzinfo=UTC
        )
        assert 0 <= (datetime.now(UTC) - entry_timestamp).total_seconds() < 1200
        published.append((*(row[name] for name in VERSION_KEY), *content))
    versions_sql = (
        f"SELECT DISTINCT * EXCLUDE entrytime FROM ({ingest_sql.PROJECT_TOUCHPOINT})"
    )
    assert to_multiset(published) == feed.expect(versions_sql)

    single_run_result = streams.stream_ingest_activities(spark, feed.source)
    assert to_multiset(single_run_result.drop("entrytime")) == feed.expect(versions_sql)
    assert re.fullmatch(
        r"\d+/\d+/\d{4} \d+:\d\d:\d\d [AP]M", single_run_result.first()["entrytime"]
    )
