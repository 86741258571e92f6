"""Access to a directory of contact centre tables stored under their standard names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchloom import schemas
from touchloom.sources import files
from touchloom.sources.exports import read_exports

EXPORT_TABLES = {
    "email": "crm_emails",
    "task": "crm_tasks",
    "phonecall": "crm_phonecalls",
}
TABLES = {
    **{table: schemas.EXPORTS[channel] for channel, table in EXPORT_TABLES.items()},
    "touchpoint_events": schemas.EVENT,
    "feedback_events": schemas.EVENT,
    "activity_touchpoints": schemas.TOUCHPOINT,
    "generated_text": schemas.FEEDBACK,
    "chat_responses": schemas.CHAT_CALL,
    "image_responses": schemas.IMAGE_CALL,
    "feedback_requests": schemas.FEEDBACK_REQUEST,
    "erasure_requests": schemas.ERASURE_REQUEST,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``. Each is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.location(table))

    def watch(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        return files.watch(self.spark, self.location(table), TABLES[table])

    def exports(self) -> dict[str, str]:
        """Return the path of each channel's CRM export."""
        return {
            channel: self.location(table) for channel, table in EXPORT_TABLES.items()
        }

    def activities(self) -> DataFrame:
        """Read and union the three CRM exports."""
        return read_exports(self.spark, self.exports())

    def touchpoints(self) -> DataFrame:
        """Read the touchpoint landing table."""
        return self.read("activity_touchpoints")

    def feedback(self) -> DataFrame:
        """Read the feedback landing table."""
        return self.read("generated_text")
