"""Queries that build rollups, histories and prompts from the touchpoint table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.operators import histories, touchpoints
from touchloom.plans import summaries, upkeep
from touchloom.queries.defaults import RUN_ID
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset

BUDGET_CHARS = 8000
BUDGET_ITEMS = 50

_HISTORY_COLUMNS = (
    "regarding",
    "customerid",
    "item_count",
    "history_chars",
    "piece_no",
    "history",
)


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer name with its max description and max customer ID."""
    return touchpoints.roll_up(Dataset(spark, folder).touchpoints()).drop("touchpoints")


def rollup_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up touchpoints by customer name, ignoring case and trailing spaces."""
    return touchpoints.roll_up_ignoring_case(Dataset(spark, folder).touchpoints())


def descriptions_for_name(
    spark: SparkSession, folder: str, name: str = "O'Brivane Trading"
) -> DataFrame:
    """Return all descriptions for a customer name, which may contain special characters."""
    return touchpoints.get_descriptions_by_name(
        Dataset(spark, folder).touchpoints(), name
    )


def join_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join each rollup row to its touchpoints on customer name."""
    return touchpoints.join_rollup_to_history(Dataset(spark, folder).touchpoints())


def compact_touchpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate touchpoints into a date-partitioned table and return them with their counts."""
    table_path = scratch_folder(spark, "compact")
    return upkeep.compact_touchpoints(
        Dataset(spark, folder).touchpoints(), table_path, RUN_ID
    )


def history_concat(
    spark: SparkSession, folder: str, piece_chars: int = histories.STORED_CHUNK_CHARS
) -> DataFrame:
    """Concatenate the history per name, splitting it across rows if it exceeds ``piece_chars``."""
    chunks = histories.histories_by_name(
        Dataset(spark, folder).touchpoints(), piece_chars
    )
    return chunks.select(*_HISTORY_COLUMNS)


def history_repeat_max(
    spark: SparkSession, folder: str, piece_chars: int = histories.STORED_CHUNK_CHARS
) -> DataFrame:
    """Repeat each name's max description once per touchpoint, chunked like ``history_concat``."""
    chunks = histories.repeated_histories(
        Dataset(spark, folder).touchpoints(), piece_chars
    )
    return chunks.select(*_HISTORY_COLUMNS)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the full prompt for each customer name and return its length and checksum."""
    table_path = scratch_folder(spark, "prompts")
    prompts = summaries.store_prompts(
        Dataset(spark, folder).touchpoints(), table_path, RUN_ID
    )
    return histories.compute_prompt_checksums(prompts)


def budget_histories(
    spark: SparkSession,
    folder: str,
    max_items: int = BUDGET_ITEMS,
    max_chars: int = BUDGET_CHARS,
) -> DataFrame:
    """Truncate each name's history to the latest touchpoints that fit in one chat model call."""
    return histories.truncate_to_budget(
        Dataset(spark, folder).touchpoints(), max_items, max_chars
    )


def split_long_histories(
    spark: SparkSession, folder: str, max_chars: int = BUDGET_CHARS
) -> DataFrame:
    """Split each name's full history into chunks that each fit in one chat model call."""
    items = histories.get_named_items(Dataset(spark, folder).touchpoints())
    return histories.split(items, ["regarding"], max_chars).select(
        "regarding",
        "piece_no",
        F.col("history").alias("piece_text"),
        F.length("history").alias("piece_chars"),
    )
