"""Aggregations and lookups on the touchpoint table. Names match exactly unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.clock import parse_entry_time, utc_date
from touchloom.functions.text import null_to_empty
from touchloom.operators.activities import TOUCHPOINT_CONTENT_COLUMNS
from touchloom.operators.lookup import LookupTable


def roll_up(touchpoints: DataFrame) -> DataFrame:
    """Return the max description, max customer ID and row count for each name, including null.

    The two maxima are computed independently, so they may come from different rows, or even from
    different customers with the same name.
    """
    return touchpoints.groupBy("regarding").agg(
        F.max("description").alias("description"),
        F.max("customerid").alias("customerid"),
        F.count("*").alias("touchpoints"),
    )


def roll_up_ignoring_case(touchpoints: DataFrame) -> DataFrame:
    """Aggregate touchpoints by name, ignoring case and trailing spaces."""
    # Use an explicit collation so that lowercasing does not depend on the JVM locale.
    name_key = F.lower(F.collate(F.rtrim("regarding"), "UNICODE")).cast("string")
    return (
        roll_up(touchpoints)
        .groupBy(name_key.alias("name_key"))
        .agg(
            F.min("regarding").alias("regarding"),
            F.count("regarding").alias("spellings"),
            F.sum("touchpoints").alias("touchpoints"),
            F.max("description").alias("description"),
            F.max("customerid").alias("customerid"),
        )
    )


def get_descriptions_by_name(touchpoints: DataFrame, name: str) -> DataFrame:
    """Return all descriptions for a name, which is passed as a literal to prevent SQL injection."""
    return touchpoints.filter(F.col("regarding") == F.lit(name)).select("description")


def join_rollup_to_history(touchpoints: DataFrame) -> DataFrame:
    """Join each rollup row to its touchpoints, using the name as the join key.

    A null name is looked up as '', so the null group matches rows with an empty name instead of
    its own rows. It is therefore the only group that can be unmatched.
    """
    rollup_lookup = LookupTable(
        roll_up(touchpoints).select(
            null_to_empty("regarding").alias("name"),
            "regarding",
            "customerid",
            F.col("description").alias("max_description"),
        ),
        ["name"],
    )
    named_df = touchpoints.filter("regarding IS NOT NULL")
    matched_df = rollup_lookup.join(
        named_df.select(F.col("regarding").alias("name"), "description"), "inner"
    )
    unmatched_df = rollup_lookup.table.filter("regarding IS NULL").join(
        rollup_lookup.table.filter("regarding = ''").select("name"), "name", "anti"
    )
    return (
        matched_df.withColumn("has_match", F.lit(True))
        .unionByName(
            unmatched_df.withColumn("has_match", F.lit(False)), allowMissingColumns=True
        )
        .select(
            "regarding", "customerid", "max_description", "description", "has_match"
        )
    )


def deduplicate_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """Deduplicate touchpoints by content, adding the row count and first and last entry times."""
    return (
        touchpoints.withColumn("entry", parse_entry_time(F.col("entrytime")))
        .groupBy(*TOUCHPOINT_CONTENT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("entry").alias("first_entry"),
            F.max("entry").alias("last_entry"),
            utc_date(F.min("entry")).alias("entry_date"),
            (F.count("*") - F.count("entry")).alias("unreadable_times"),
        )
    )
