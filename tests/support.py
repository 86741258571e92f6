"""Shared test data builders and comparison helpers."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchloom import schemas
from touchloom.operators.lookup import BROADCAST_BYTES_CONF
from touchloom.sources import files
from touchloom.sources.dataset import TABLES

START = datetime(2024, 2, 1, tzinfo=UTC)

# Force small inputs through the large-input code paths: many partitions and salted lookup joins.
AS_ON_A_CLUSTER = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def touchpoints(spark, *rows) -> DataFrame:
    """Build a touchpoint DataFrame from ``(customerid, regarding, description)`` tuples."""
    return make_df(
        spark,
        [(None, customer_id, name, None, text) for customer_id, name, text in rows],
        schemas.TOUCHPOINT,
    )


def event(
    event_id: int, minutes: float, payload: dict | bytes, shard: int = 0
) -> tuple:
    body = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return event_id, shard, timestamp_at(minutes), body


def make_activity(
    activityid: str, link: tuple | None, description=None, version=1, **overrides
) -> dict:
    return {
        "activityid": activityid,
        "versionnumber": version,
        "createdon": START,
        "modifiedon": START,
        "regardingobjectid": link and dict(zip(("id", "name"), link)),
        "description": description,
        **overrides,
    }


def activities(spark, *emails: dict) -> DataFrame:
    rows = [{"channel": "email", **row} for row in emails]
    return make_df(
        spark, rows, f"channel string, {schemas.EXPORTS['email']}, category string"
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(result: DataFrame | pa.Table | list, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, rounding floats to nine significant digits."""

    def to_hashable(value):
        if isinstance(value, dict):
            return to_hashable(list(value.values()))
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return float(f"{value:.9g}") if isinstance(value, float) else value

    if columns:
        result = result.select(*columns)
    return Counter(
        map(
            to_hashable, result if isinstance(result, list) else collect_records(result)
        )
    )


def run_sql(statement: str, folder: str, tables=TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_request_fields(request) -> dict:
    if isinstance(request, tuple):
        return request._asdict()
    names = ("instruction", "history", "max_tokens", "customer_id", "attempt")
    return {name: getattr(request, name) for name in names}


class CallRecorder:
    """Wraps models to record each request made on an executor in its own file."""

    def __init__(self, folder: Path):
        self.folder = folder / f"calls-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self._seen = set()

    def wrap(self, model, should_fail=lambda request: False):
        folder, connect = self.folder, model.connect

        def connect_with_recording():
            client = connect()

            def call(request):
                (folder / uuid.uuid4().hex).write_text(
                    json.dumps(get_request_fields(request))
                )
                if should_fail(request):
                    raise ConnectionError("no route")
                return client(request)

            return call

        policy = replace(model.policy, backoff_seconds=0)
        return replace(model, connect=connect_with_recording, policy=policy)

    def take(self) -> list[dict]:
        """Return the requests recorded since the previous call to this method."""
        new_paths = set(self.folder.iterdir()) - self._seen
        self._seen |= new_paths
        return [json.loads(path.read_text()) for path in new_paths]


def count_saved_per_task(folder: Path, kind: str = "chat") -> list[int]:
    """Count the responses each task saved under ``folder/work``, omitting tasks with none."""
    part_files = folder.glob(f"work/{kind}_answers/*/*/part-*")
    return [
        num_rows for path in part_files if (num_rows := pq.read_metadata(path).num_rows)
    ]


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before(folder_part: str):
    """Abort the job just before it commits a write to a path containing ``folder_part``."""
    original_write = files.write_atomically

    def raise_stop(_staging):
        raise Stop(folder_part)

    def write_or_stop(spark, writer, folder, check=None):
        original_write(
            spark, writer, folder, raise_stop if folder_part in folder else check
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_atomically", write_or_stop)
        try:
            yield
        except Exception as error:
            assert isinstance(error, Stop) or f"Stop: {folder_part}" in str(error)
        else:
            raise AssertionError(f"Nothing was written to {folder_part}")
