"""Command-line interface with one subcommand per job. Options are derived from its parameters."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchloom import schemas
from touchloom.models.hosted import (
    configured_chat,
    configured_image,
    create_https_fetcher,
)
from touchloom.models.offline import OFFLINE_CHAT, OFFLINE_IMAGE
from touchloom.operators import histories
from touchloom.plans import end_to_end, erasure, pictures, publish, serve, upkeep
from touchloom.plans import enrich as enrich_jobs
from touchloom.plans import ingest as ingest_jobs
from touchloom.queries.catalog import all_queries
from touchloom.session import build_session
from touchloom.sources import exports
from touchloom.sources.dataset import TABLES
from touchloom.sources.streams import EventStream, LimitedStream, open_stream
from touchloom.sources.tables import read_table
from touchloom.sources.warehouse import SqlTable, Warehouse, configured_table
from touchloom.streaming import landing
from touchloom.streaming.bursts import BurstSummaryStore
from touchloom.streaming.ingest import ingest_versions

EXIT_NOT_FOUND = 4

HISTORY_QUERIES = {
    "by-name": histories.histories_by_name,
    "by-id": histories.histories_by_id,
    "repeated": histories.repeated_histories,
}

RECORD_SCHEMAS = {"touchpoints": schemas.TOUCHPOINT, "feedback": schemas.FEEDBACK}

_CURRENT, _SQL = "current:", "sql:"
_TABLE_HELP = (
    f"a location, or {_SQL}TABLE in the database of spark.touchloom.warehouse.*"
)
_MODEL_HELP = (
    "'hosted' (see the spark.touchloom.* settings), 'offline', or module:attribute"
)
_OPTIONS = {
    "emails": {"help": "location of the email export"},
    "tasks": {"help": "location of the task export"},
    "phonecalls": {"help": "location of the phone call export"},
    "file_format": {"choices": exports.FORMATS, "help": "format of the exports"},
    "stream": {"help": "event stream: a folder, or kafka://host:port/topic"},
    "max_bytes": {
        "type": int,
        "help": "largest event to publish; others go to FOLDER/oversized",
    },
    "stream_name": {
        "choices": schemas.STREAMS,
        "help": "which kind of events FOLDER has landed",
    },
    "touchpoints": {"help": f"touchpoint table: {_TABLE_HELP}"},
    "feedback": {
        "help": f"feedback table: {_TABLE_HELP}, or {_CURRENT}FOLDER of keep-current"
    },
    "into": {"help": f"{_SQL}TABLE in which the feedback is to land"},
    "archive": {"help": "folder that keeps the pictures"},
    "address": {"help": "address under which that folder is served"},
    "fetcher": {"help": "module:attribute of a Fetcher to use instead of plain HTTPS"},
    "chat_calls": {"help": "location of the log of chat calls"},
    "image_calls": {"help": "location of the log of image calls"},
    "requests": {"help": "location of the log of lookups, or of requests for erasure"},
    "folder": {"help": "folder in which the job keeps its tables and progress"},
    "output": {"help": "folder for the result"},
    "run_id": {
        "help": "name of this run; give the same one again to finish a stopped run"
    },
    "clock": {"type": datetime.fromisoformat, "help": "ISO time to use instead of now"},
    "every": {
        "help": "keep running, such as '1 minute'; otherwise stop when the input ends"
    },
    "batch_limit": {
        "type": int,
        "help": "most files, or Kafka records, per micro-batch",
    },
    "chat": {"help": f"chat model: {_MODEL_HELP}"},
    "image": {"help": f"image model: {_MODEL_HELP}"},
    "history": {"choices": list(HISTORY_QUERIES), "help": "what the chat model reads"},
    "customer_id": {"help": "the id to look up"},
    "url": {"help": "JDBC address of the database"},
    "table": {"help": "name of the table in the database"},
    "holds": {"choices": list(RECORD_SCHEMAS), "help": "what that table holds"},
    "user": {"help": "database user"},
    "password_variable": {
        "help": "environment variable that holds the database password"
    },
    "readers": {"type": int, "help": "number of parallel connections"},
    "split_by": {"help": "integer SQL expression by which readers share the rows"},
    "ranges_of": {
        "help": "indexed column of GUIDs of which each reader takes a range instead"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder that holds the tables under their usual names"},
}


def ingest(
    spark,
    emails,
    tasks,
    phonecalls,
    stream,
    folder,
    run_id,
    file_format="parquet",
    clock=None,
    max_bytes=None,
):
    """Publish a touchpoint event for every linked activity."""
    activities = exports.read_exports(
        spark, _locations_by_channel(emails, tasks, phonecalls), file_format
    )
    sink = _open_sink(spark, stream, folder, max_bytes)
    print(ingest_jobs.ingest(activities, sink, f"{folder}/rejected", run_id, clock))


def ingest_changes(
    spark,
    emails,
    tasks,
    phonecalls,
    stream,
    folder,
    run_id,
    file_format="parquet",
    clock=None,
    max_bytes=None,
):
    """Publish only the touchpoints that are new or changed since the last run."""
    activities = exports.read_exports(
        spark, _locations_by_channel(emails, tasks, phonecalls), file_format
    )
    sink = _open_sink(spark, stream, folder, max_bytes)
    changes = ingest_jobs.ingest_changes(activities, sink, folder, run_id, clock)
    changes.groupBy("change_kind").count().show()


def watch_exports(
    spark,
    emails,
    tasks,
    phonecalls,
    stream,
    folder,
    file_format="parquet",
    every=None,
    max_bytes=None,
):
    """Watch the exports and publish each new activity version."""
    activities = exports.watch_exports(
        spark, _locations_by_channel(emails, tasks, phonecalls), file_format
    )
    sink = _open_sink(spark, stream, folder, max_bytes)
    ingest_versions(activities, sink, folder).start(every).awaitTermination()


def land_touchpoints(spark, stream, folder, every=None, batch_limit=None):
    """Append the touchpoint stream to FOLDER/table, exactly once."""
    events = open_stream(spark, stream).watch(batch_limit)
    landing.land_touchpoints(events, folder).start(every).awaitTermination()


def enrich(
    spark,
    touchpoints,
    stream,
    folder,
    run_id,
    chat,
    image,
    history="by-name",
    max_bytes=None,
):
    """Generate a summary and an image for every customer, and publish the feedback."""
    history_query = HISTORY_QUERIES[history]
    report = enrich_jobs.enrich(
        _table(spark, touchpoints, schemas.TOUCHPOINT),
        _open_sink(spark, stream, folder, max_bytes),
        folder,
        run_id,
        _resolve_model(spark, chat, configured_chat, OFFLINE_CHAT),
        _resolve_model(spark, image, configured_image, OFFLINE_IMAGE),
        (
            end_to_end.fetching_once(history_query)
            if touchpoints.startswith(_SQL)
            else history_query
        ),
    )
    print(report)


def enrich_warehouse(
    spark, touchpoints, into, stream, folder, run_id, chat, image, max_bytes=None
):
    """Enrich touchpoints from a SQL database and write the feedback back to it."""
    report = end_to_end.enrich_in_warehouse(
        _open_sql_table(spark, touchpoints, schemas.TOUCHPOINT),
        _open_sql_table(spark, into, schemas.FEEDBACK),
        _open_sink(spark, stream, folder, max_bytes),
        folder,
        run_id,
        _resolve_model(spark, chat, configured_chat, OFFLINE_CHAT),
        _resolve_model(spark, image, configured_image, OFFLINE_IMAGE),
    )
    print(report)


def land_feedback(spark, stream, folder, every=None, batch_limit=None, into=None):
    """Append the feedback stream to FOLDER/table or a database table, exactly once."""
    events = open_stream(spark, stream).watch(batch_limit)
    table = _open_sql_table(spark, into, schemas.FEEDBACK) if into else None
    landing.land_feedback(events, folder, table).start(every).awaitTermination()


def repair(spark, folder, stream_name):
    """Recover events from FOLDER/quarantine whose only errors are key case or an array wrapper."""
    open_table, keys = landing.LANDINGS[stream_name]
    quarantine = landing.quarantine_of(spark, folder)
    outcomes = publish.repair_quarantine(quarantine, open_table(spark, folder), keys)
    outcomes.groupBy("outcome").count().show()


def keep_current(spark, stream, feedback, folder, every=None, batch_limit=None):
    """Maintain one current feedback row per customer, seeded from a feedback table."""
    events = open_stream(spark, stream).watch(batch_limit)
    job = landing.keep_feedback_current(events, _read_feedback(spark, feedback), folder)
    job.start(every).awaitTermination()


def summarize_bursts(spark, stream, folder, chat, every=None, batch_limit=None):
    """Summarize each burst of a customer's touchpoints after a period of inactivity."""
    store = BurstSummaryStore(
        spark, folder, _resolve_model(spark, chat, configured_chat, OFFLINE_CHAT)
    )
    store.follow(open_stream(spark, stream).watch(batch_limit)).start(
        every
    ).awaitTermination()
    store.flush()


def export(spark, feedback, output):
    """Export the full feedback list as JSON files."""
    row_count = serve.export_list(_read_feedback(spark, feedback), output)
    print(f"{row_count} rows" if row_count else "not found")
    return 0 if row_count else EXIT_NOT_FOUND


def lookup(spark, feedback, customer_id):
    """Print the feedback row served for one customer id."""
    is_sql_table = feedback.startswith(_SQL)
    table = _open_sql_table(spark, feedback, schemas.FEEDBACK) if is_sql_table else None
    row = serve.look_up(table or _read_feedback(spark, feedback), customer_id).first()
    print(json.dumps(dict(zip(schemas.FEEDBACK_KEYS, row))) if row else "not found")
    return 0 if row else EXIT_NOT_FOUND


def answer(spark, requests, feedback, output):
    """Process a log of lookup requests and write the responses as JSON files."""
    lookups = read_table(spark, requests, schemas.FEEDBACK_REQUEST)
    serve.answer_requests(lookups, _read_feedback(spark, feedback), output)


def run_all(
    spark,
    emails,
    tasks,
    phonecalls,
    folder,
    run_id,
    chat,
    image,
    file_format="parquet",
    clock=None,
):
    """Run the full pipeline, from the CRM exports to the feedback list in FOLDER/exports/RUN_ID."""
    end_to_end.activities_to_feedback(
        exports.read_exports(
            spark, _locations_by_channel(emails, tasks, phonecalls), file_format
        ),
        folder,
        run_id,
        _resolve_model(spark, chat, configured_chat, OFFLINE_CHAT),
        _resolve_model(spark, image, configured_image, OFFLINE_IMAGE),
        clock,
    )


def replay(spark, touchpoints, stream, run_id, folder=None, max_bytes=None):
    """Republish the landed touchpoints as events."""
    touchpoints_df = _table(spark, touchpoints, schemas.TOUCHPOINT)
    sink = _open_sink(spark, stream, folder, max_bytes)
    print(f"{publish.replay_touchpoints(touchpoints_df, sink, run_id)} events")


def publish_saved(
    spark, chat_calls, image_calls, stream, folder, run_id, max_bytes=None
):
    """Rebuild feedback from the model call logs and publish it without calling a model."""
    publish.publish_saved_feedback(
        read_table(spark, chat_calls, schemas.CHAT_CALL),
        read_table(spark, image_calls, schemas.IMAGE_CALL),
        _open_sink(spark, stream, folder, max_bytes),
        f"{folder}/rejected",
        run_id,
    )


def compact(spark, touchpoints, output, run_id):
    """Deduplicate the touchpoint table into a typed table partitioned by day."""
    upkeep.compact_touchpoints(
        _table(spark, touchpoints, schemas.TOUCHPOINT), output, run_id
    )


def refresh_images(spark, feedback, output, folder, run_id, image, clock=None):
    """Regenerate images whose URL is missing or has expired."""
    model = _resolve_model(spark, image, configured_image, OFFLINE_IMAGE)
    upkeep.refresh_images(
        _read_feedback(spark, feedback), output, folder, run_id, model, clock
    )


def archive_images(
    spark, feedback, output, folder, run_id, archive, address, fetcher=None
):
    """Copy images to permanent storage and point the feedback URLs at the archived copies."""
    client = pkgutil.resolve_name(fetcher) if fetcher else create_https_fetcher()
    store = pictures.Archive(archive, address)
    feedback_df = _read_feedback(spark, feedback)
    feedback_df = pictures.archive_images(
        feedback_df, output, folder, run_id, store, client
    )
    feedback_df.groupBy("outcome").count().show()


def erase(
    spark, requests, touchpoints, feedback, chat_calls, image_calls, output, chat
):
    """Write the four PII tables to OUTPUT with the requested customers and their text erased."""
    locations = zip(
        erasure.PII_TABLES, (touchpoints, feedback, chat_calls, image_calls)
    )
    tables = {
        name: _table(spark, location, TABLES[name]) for name, location in locations
    }
    model = _resolve_model(spark, chat, configured_chat, OFFLINE_CHAT)
    erasure_requests = read_table(spark, requests, schemas.ERASURE_REQUEST)
    print(erasure.erase_customers(erasure_requests, tables, output, model))


def copy_warehouse(
    spark,
    url,
    table,
    output,
    run_id,
    holds="touchpoints",
    user=None,
    password_variable=None,
    readers=8,
    split_by=None,
    ranges_of=None,
):
    """Copy the touchpoint or feedback table out of a SQL database."""
    credentials = {"user": user} if user else {}
    if password_variable:
        credentials["password"] = os.environ[password_variable]
    warehouse = Warehouse(url, credentials)
    source = SqlTable(
        spark, warehouse, table, RECORD_SCHEMAS[holds], readers, split_by, ranges_of
    )
    upkeep.copy_from_warehouse(source, output, run_id)


def query(spark, name, data, output=None):
    """Run a predefined query, and show its first rows or write the result as Parquet."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


COMMANDS = (
    ingest,
    ingest_changes,
    watch_exports,
    land_touchpoints,
    enrich,
    enrich_warehouse,
    land_feedback,
    repair,
    keep_current,
    summarize_bursts,
    export,
    lookup,
    answer,
    run_all,
    replay,
    publish_saved,
    compact,
    refresh_images,
    archive_images,
    erase,
    copy_warehouse,
    query,
)


def _locations_by_channel(*locations: str) -> dict[str, str]:
    return dict(zip(schemas.CHANNELS, locations, strict=True))


def _open_sink(
    spark: SparkSession, stream: str, folder: str | None, limit: int | None
) -> EventStream:
    if limit is None:
        return open_stream(spark, stream)
    if not folder:
        raise ValueError("--max-bytes needs a --folder for the oversized events")
    return LimitedStream(open_stream(spark, stream), limit, f"{folder}/oversized")


def _open_sql_table(spark: SparkSession, location: str, schema: str) -> SqlTable:
    return configured_table(spark, location.removeprefix(_SQL), schema)


def _table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    if location.startswith(_SQL):
        return _open_sql_table(spark, location, schema).read()
    return read_table(spark, location, schema)


def _read_feedback(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith(_CURRENT):
        table = landing.current_feedback(spark, location.removeprefix(_CURRENT))
        if not table.changes.live_loads():
            raise FileNotFoundError(f"There is no serving table at {location}")
        return table.read().select(*(key.lower() for key in schemas.FEEDBACK_KEYS))
    return _table(spark, location, schemas.FEEDBACK)


def _resolve_model(
    spark: SparkSession, model_spec: str, hosted_factory: Callable, offline_model
):
    if model_spec == "hosted":
        return hosted_factory(spark)
    return (
        offline_model if model_spec == "offline" else pkgutil.resolve_name(model_spec)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("touchloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, 0 or ``EXIT_NOT_FOUND``. Exceptions propagate."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchloom").setLevel(logging.INFO)
    command = arguments.pop("command")
    return command(SparkSession.getActiveSession() or build_session(), **arguments) or 0
