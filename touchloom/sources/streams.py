"""Event streams backed by a Parquet directory or a Kafka topic.

Both expose the same envelope schema to consumers, :data:`touchloom.schemas.EVENT`.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchloom import schemas
from touchloom.session import observe_metrics
from touchloom.sources import files
from touchloom.sources.tables import Table, create_empty_df, build_count_aggregates

OVERSIZED_PAYLOAD_SCHEMA = "payload binary, size_bytes bigint, reject_reason string"

_KAFKA_SCHEME = "kafka://"
_KAFKA_CONF_PREFIX = "spark.touchloom.kafka."
_OFFSET_BITS = 48


class EventStream(Protocol):
    """Event stream interface. ``max_bytes`` is the payload size limit, or ``None`` if unlimited."""

    max_bytes: int | None

    def publish(
        self, events: DataFrame, label: str, /, **counted: Column
    ) -> dict[str, int]:
        """Append the binary ``payload`` column, sending any other columns as headers.

        Returns the number of ``rows`` written under the label and the number matching each
        condition in ``counted``. The counts are collected during the write.
        """

    def watch(self, batch_limit: int | None = None) -> DataFrame:
        """Read all events from the beginning as a streaming DataFrame."""


class FolderStream:
    """A directory-backed stream. Each label is published atomically and exactly once."""

    max_bytes = None

    def __init__(self, spark: SparkSession, folder: str, num_shards: int = 8):
        self.spark = spark
        self.folder = folder
        self.shards = num_shards

    def publish(
        self, events: DataFrame, label: str, /, **counted: Column
    ) -> dict[str, int]:
        """Assign each event a new id, shard and timestamp, and append it without a shuffle."""
        folder = f"{self.folder}/label={files.validate_label(label)}"
        if not files.exists(self.spark, folder):
            self._write(events, folder, counted)
        return files.read_counts(self.spark, folder)

    def read(self, headers_schema: str | None = None) -> DataFrame:
        """Read all published events, including the header columns in ``headers_schema``."""
        schema = (
            f"{schemas.EVENT}, {headers_schema}" if headers_schema else schemas.EVENT
        )
        if not files.exists(self.spark, self.folder):
            return create_empty_df(self.spark, StructType.fromDDL(schema))
        return self.spark.read.schema(schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def watch(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the events, up to ``batch_limit`` files per micro-batch."""
        return files.watch(
            self.spark, self.folder, schemas.EVENT, max_files=batch_limit
        )

    def _write(
        self, events: DataFrame, folder: str, counted: Mapping[str, Column]
    ) -> None:
        # The next unused id is stored as a directory name and advanced before events are committed.
        id_dir = f"{self.folder}/_next_id"
        observation = Observation()
        first_id = max(
            map(int, files.list_names_descending(self.spark, id_dir, "*")), default=0
        )

        def prepare_commit(staging_dir: str) -> None:
            metrics = observation.get
            if (last_id := metrics.pop("_last_id")) is not None:
                files.make_folder(self.spark, f"{id_dir}/{first_id}")
                files.move(
                    self.spark, f"{id_dir}/{first_id}", f"{id_dir}/{last_id + 1}"
                )
            files.write_counts(self.spark, staging_dir, metrics)

        event_id = F.monotonically_increasing_id() + F.lit(first_id)
        enveloped = events.withColumn("event_id", event_id).withColumns(
            {
                "shard_id": F.pmod(F.xxhash64("event_id"), F.lit(self.shards)),
                "enqueued_at": F.current_timestamp(),
            }
        )
        observed = observe_metrics(
            enveloped,
            observation,
            build_count_aggregates(counted) | {"_last_id": F.max("event_id")},
        )
        files.write_atomically(
            self.spark, observed.write.format("parquet"), folder, prepare_commit
        )


class LimitedStream:
    """A stream wrapper that enforces a payload size limit of ``max_bytes``.

    Larger events are quarantined intact, with their headers, in the table at ``oversized_folder``
    and counted as ``oversized``. They are included in all other publish counts except ``rows``.
    """

    def __init__(self, stream: EventStream, max_bytes: int, oversized_folder: str):
        self.stream = stream
        self.max_bytes = max_bytes
        self.oversized_folder = oversized_folder

    def publish(
        self, events: DataFrame, label: str, /, **counted: Column
    ) -> dict[str, int]:
        """Quarantine oversized events, then publish the rest."""
        size = F.length("payload").cast("bigint")
        reject_columns = {"size_bytes": size, "reject_reason": F.lit("too_large")}
        oversized = events.filter(size > self.max_bytes).withColumns(reject_columns)
        table = Table(
            events.sparkSession, self.oversized_folder, oversized.schema.toDDL()
        )
        table.append(oversized, label, **counted)
        oversized_counts = table.counts(label)
        sent_counts = self.stream.publish(
            events.filter(size <= self.max_bytes), label, **counted
        )
        total_counts = {
            name: sent_counts[name] + oversized_counts[name] for name in counted
        }
        return sent_counts | total_counts | {"oversized": oversized_counts["rows"]}

    def watch(self, batch_limit: int | None = None) -> DataFrame:
        """Read the published events as a streaming DataFrame."""
        return self.stream.watch(batch_limit)


class KafkaStream:
    """A Kafka-backed stream with at-least-once publishing. Requires Spark's Kafka connector."""

    max_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        client_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topic = topic
        settings = {"bootstrap.servers": servers, **(client_settings or {})}
        self.options = {f"kafka.{name}": value for name, value in settings.items()}

    def publish(
        self, events: DataFrame, label: str, /, **counted: Column
    ) -> dict[str, int]:
        """Publish events without a key so a high-volume customer cannot cause a hot partition."""
        observation = Observation()
        records = to_kafka_records(
            observe_metrics(events, observation, build_count_aggregates(counted)), label
        )
        records.write.format("kafka").options(topic=self.topic, **self.options).save()
        return observation.get

    def watch(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic, up to ``batch_limit`` events per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.topic, startingOffsets="earliest", **self.options
        )
        if batch_limit is not None:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return from_kafka_records(reader.load())


def to_kafka_records(events: DataFrame, label: str) -> DataFrame:
    """Convert events to Spark's Kafka sink schema, with the label and other columns as headers."""
    labelled = events.withColumn("label", F.lit(label))
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in labelled.columns
        if name != "payload"
    )
    return labelled.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to events, deriving the event id from the partition and offset."""
    shard = F.col("partition").cast("bigint")
    return records.select(
        (F.shiftleft(shard, _OFFSET_BITS) + F.col("offset")).alias("event_id"),
        shard.alias("shard_id"),
        F.col("timestamp").alias("enqueued_at"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def open_stream(spark: SparkSession, location: str) -> EventStream:
    """Open a Kafka stream for ``kafka://host:port/topic``, or a directory-backed stream otherwise.

    Session settings prefixed with ``spark.touchloom.kafka.`` are passed to the Kafka client.
    """
    if not location.startswith(_KAFKA_SCHEME):
        return FolderStream(spark, location)
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, got {location!r}")
    settings = {
        name.removeprefix(_KAFKA_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_KAFKA_CONF_PREFIX)
    }
    return KafkaStream(spark, servers, topic, settings)
