"""Queries that serve feedback and audit how it was served."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.analytics import audits, freshness
from touchloom.operators import feedback as serving
from touchloom.plans import serve, upkeep
from touchloom.queries.defaults import RUN_ID
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset


def list_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return all feedback rows in the list response format."""
    return serving.as_list(Dataset(spark, folder).feedback())


def count_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feedback row count and whether any feedback exists."""
    row_count = F.count("*")
    feedback = Dataset(spark, folder).feedback()
    return feedback.agg(
        row_count.alias("feedback_rows"), (row_count > 0).alias("found")
    )


def export_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feedback list as JSON files, and read them back."""
    output_dir = scratch_folder(spark, "feedback-list")
    serve.export_list(Dataset(spark, folder).feedback(), output_dir)
    return serve.read_list(spark, output_dir)


def feedback_by_id(
    spark: SparkSession,
    folder: str,
    customer_id: str = "7c1e4b52-9a30-4d6f-8e21-5b0d3fa6c901",
) -> DataFrame:
    """Return the feedback row served for a customer ID, or an empty DataFrame if not found."""
    return serving.served_for(Dataset(spark, folder).feedback(), customer_id)


def first_feedback_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feedback row served for each customer ID."""
    return serving.served(Dataset(spark, folder).feedback())


def answer_feedback_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write each logged lookup's response (served row or not found) as JSON and return it."""
    data = Dataset(spark, folder)
    output_dir = scratch_folder(spark, "answers")
    return serve.answer_requests(
        data.read("feedback_requests"), data.feedback(), output_dir
    )


def request_miss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested IDs that match no feedback, with the reason for each miss."""
    data = Dataset(spark, folder)
    requests = data.read("feedback_requests")
    events = data.read("feedback_events")
    return audits.diagnose_lookup_misses(
        requests, data.feedback(), events, data.touchpoints()
    )


def feedback_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published feedback and its age as of each logged lookup."""
    data = Dataset(spark, folder)
    requests = data.read("feedback_requests")
    events = data.read("feedback_events")
    return freshness.feedback_at_request_time(requests, events)


def feedback_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each customer's summary versions with their validity intervals."""
    events = Dataset(spark, folder).read("feedback_events")
    return upkeep.write_feedback_history(
        events, scratch_folder(spark, "versions"), RUN_ID
    )


def stale_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with touchpoints newer than their last published feedback."""
    data = Dataset(spark, folder)
    return freshness.stale_customers(
        data.read("touchpoint_events"), data.read("feedback_events")
    )


def broken_images_served(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily lookups that served a missing or expired image, to schedule image refreshes."""
    data = Dataset(spark, folder)
    return freshness.broken_images_served(
        data.read("feedback_requests"), data.feedback()
    )


def feedback_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored feedback rows that are too long, incomplete, duplicated or never served."""
    return audits.check_feedback_rules(Dataset(spark, folder).feedback())


def sample_feedback_for_review(
    spark: SparkSession, folder: str, per_stratum: int = 50, salt: str = "review:"
) -> DataFrame:
    """Return a deterministic stratified sample of served summaries.

    The empty, normal and long strata each contribute up to ``per_stratum`` rows.
    """
    return audits.sample_for_review(
        Dataset(spark, folder).feedback(), per_stratum, salt
    )
