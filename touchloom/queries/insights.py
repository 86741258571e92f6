"""Reporting queries for customer analytics, text analysis and workload sizing."""

from pyspark.sql import DataFrame, SparkSession

from touchloom.analytics import (
    audits,
    customers,
    identity,
    reasons,
    service,
    sizing,
    topics,
    vocabulary,
)
from touchloom.session import scratch_folder
from touchloom.sources.dataset import Dataset


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's counts by channel, first and last contact, and served feedback."""
    data = Dataset(spark, folder)
    return customers.build_overview(data.activities(), data.feedback())


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's activities chronologically across all channels."""
    return customers.build_timeline(Dataset(spark, folder).activities())


def email_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each email to a thread, propagating the customer ID to unlinked replies."""
    return customers.email_threads(Dataset(spark, folder).read("crm_emails"))


def email_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time to first reply for each incoming email, or null if it is unanswered."""
    return service.response_times(Dataset(spark, folder).read("crm_emails"))


def repeat_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Count repeat contacts (same customer and reason within seven days) by week and reason."""
    return service.repeat_contacts(Dataset(spark, folder).activities())


def renamed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer IDs with multiple names and the period each name was in use."""
    return identity.find_name_changes(Dataset(spark, folder).touchpoints())


def namesake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer IDs that share a name and the ID their merged summary is served under."""
    return identity.find_shared_names(Dataset(spark, folder).touchpoints())


def entangled_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of customer IDs connected by shared names, directly or through renames."""
    return identity.find_identity_clusters(Dataset(spark, folder).touchpoints())


def feedback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the feedback coverage of each customer ID.

    An ID is covered, merged into another ID with the same name, missing feedback, or an
    orphan with no touchpoints.
    """
    data = Dataset(spark, folder)
    return identity.feedback_coverage(data.touchpoints(), data.feedback())


def reconcile_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile activity and touchpoint counts per customer to detect loss and republishing."""
    data = Dataset(spark, folder)
    return audits.reconcile(
        data.activities(), data.touchpoints(), data.read("touchpoint_events")
    )


def customer_key_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top five TF-IDF terms as a summary that needs no model call."""
    return vocabulary.key_terms(Dataset(spark, folder).touchpoints())


def summary_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each stored summary's words found in the customer's touchpoints."""
    data = Dataset(spark, folder)
    return vocabulary.summary_grounding(data.feedback(), data.touchpoints())


def markup_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Count the HTML entities, tags and CSS rules left in each customer's touchpoints."""
    return vocabulary.markup_residue(Dataset(spark, folder).touchpoints())


def approx_model_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the model calls a daily, weekly or full enrichment would need on each day."""
    return sizing.estimate_model_calls(Dataset(spark, folder).activities())


def approx_payload_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate event and history size percentiles for tuning batch limits and prompt budgets."""
    data = Dataset(spark, folder)
    return sizing.size_percentiles(
        data.read("touchpoint_events"), data.read("feedback_events"), data.touchpoints()
    )


def heavy_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names, such as catch-all accounts, with at least 0.5% of all named touchpoints."""
    return sizing.find_heavy_hitter_names(Dataset(spark, folder).touchpoints())


def classify_contact_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each activity's contact reason with a model trained on agent-labeled activities."""
    activities = Dataset(spark, folder).activities()
    predictions, _ = reasons.classify(activities, scratch_folder(spark, "reason-model"))
    return predictions


def cluster_feedback_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster distinct summaries into up to eight topics, each with its top terms."""
    return topics.find_topics(Dataset(spark, folder).feedback())
