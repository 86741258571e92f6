"""Summary and image generation queries. Models are passed in as arguments."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.analytics import usage
from touchloom.functions.prompts import SUMMARY_WORDS
from touchloom.functions.text import count_tokens
from touchloom.models import ChatModel, Fetcher, ImageModel
from touchloom.models.hosted import (
    NotConfiguredError,
    configured_chat,
    configured_image,
)
from touchloom.models.offline import (
    OFFLINE_CHAT,
    OFFLINE_IMAGE,
    UNRELIABLE_CHAT,
    offline_fetcher,
)
from touchloom.operators import calls, histories
from touchloom.plans import end_to_end, erasure, pictures, summaries, upkeep
from touchloom.plans.enrich import distinct_summaries, enrich, illustrate_stored
from touchloom.plans.refresh import CurrentSummaries
from touchloom.plans.summaries import HistoryBuilder, Summarizer
from touchloom.queries.defaults import CLOCK, NEXT_RUN_ID, RUN_ID
from touchloom.session import persistent_folder, scratch_folder
from touchloom.sources.dataset import Dataset
from touchloom.sources.streams import FolderStream

logger = logging.getLogger(__name__)


def activities_to_feedback(
    spark: SparkSession,
    folder: str,
    chat: ChatModel = OFFLINE_CHAT,
    image: ImageModel = OFFLINE_IMAGE,
) -> DataFrame:
    """Run the end-to-end pipeline from the CRM exports alone and return the feedback list."""
    activities = Dataset(spark, folder).activities()
    work_folder = scratch_folder(spark, "system")
    return end_to_end.activities_to_feedback(
        activities, work_folder, RUN_ID, chat, image, CLOCK
    )


def enrich_customers(
    spark: SparkSession,
    folder: str,
    chat: ChatModel = OFFLINE_CHAT,
    image: ImageModel = OFFLINE_IMAGE,
) -> DataFrame:
    """Generate a summary and image from each name's full history, and publish the feedback."""
    return _enrich(spark, folder, chat, image, histories.histories_by_name)


def enrich_customers_as_coded(
    spark: SparkSession,
    folder: str,
    chat: ChatModel = OFFLINE_CHAT,
    image: ImageModel = OFFLINE_IMAGE,
) -> DataFrame:
    """Enrich from histories repeating each name's max description, to match existing feedback."""
    return _enrich(spark, folder, chat, image, histories.repeated_histories)


def enrich_by_customer_id(
    spark: SparkSession,
    folder: str,
    chat: ChatModel = OFFLINE_CHAT,
    image: ImageModel = OFFLINE_IMAGE,
) -> DataFrame:
    """Enrich by ID, so customers sharing a name stay separate and renamed ones keep one history."""
    feedback = _enrich(spark, folder, chat, image, histories.histories_by_id)
    return feedback.select(
        "customerid", "customer", "generatedtext", "imageurl", "history_chars"
    )


def summarize_customers(
    spark: SparkSession, folder: str, chat: ChatModel = OFFLINE_CHAT
) -> DataFrame:
    """Run only the summarization step. Return one summary per name, or null if its call failed."""
    outcomes = _summarizer(spark, chat).summarize(
        Dataset(spark, folder).touchpoints(), RUN_ID
    )
    summary = F.col("generatedtext").alias("generated_feedback")
    return outcomes.select("customerid", "customer", summary)


def summarize_with_retries(
    spark: SparkSession, folder: str, chat: ChatModel = UNRELIABLE_CHAT
) -> DataFrame:
    """Return each name's summary, outcome and attempt count, retrying an unreliable model."""
    touchpoints = Dataset(spark, folder).touchpoints()
    outcomes = summaries.summarize_names(touchpoints, _summarizer(spark, chat), RUN_ID)
    return outcomes.select(
        "regarding", "customerid", "outcome", "attempts", "generatedtext"
    )


def summarize_with_hosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's summary by the service in ``spark.touchloom.chat.*``, within its rate limit.

    Answers are kept in a lasting folder, so no run pays for a history that an earlier one has paid
    for. ``too_long`` flags a summary of over 30 words. Without such a service, no name has a
    summary and the outcome is 'not_configured'.
    """
    touchpoints = Dataset(spark, folder).touchpoints()
    try:
        chat = configured_chat(spark)
    except NotConfiguredError as error:
        names = touchpoints.groupBy("regarding").agg(
            F.max("customerid").alias("customerid")
        )
        outcomes = names.withColumns(_empty_result_columns("generatedtext", error))
    else:
        summarizer = Summarizer(chat, persistent_folder(spark, "hosted-summaries"))
        outcomes = summarizer.summarize(
            touchpoints, f"{datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}"
        )
        outcomes = outcomes.withColumn("model", F.lit(chat.name))
    is_too_long = (count_tokens("generatedtext") > SUMMARY_WORDS).alias("too_long")
    result_columns = (
        "outcome",
        "attempts",
        "generatedtext",
        is_too_long,
        "error",
        "model",
    )
    return outcomes.select("regarding", "customerid", *result_columns)


def summarize_long_histories(
    spark: SparkSession,
    folder: str,
    chat: ChatModel = OFFLINE_CHAT,
    group_size: int = 20,
) -> DataFrame:
    """Hierarchically summarize touchpoint groups into one summary per name; return every level."""
    touchpoints = Dataset(spark, folder).touchpoints()
    summarizer = _summarizer(spark, chat)
    levels = summaries.summarize_in_levels(touchpoints, summarizer, RUN_ID, group_size)
    return levels.select(
        F.col("customer").alias("regarding"),
        F.col("level").alias("round_no"),
        (F.col("piece_no") + 1).alias("group_no"),
        F.col("input_count").cast("int"),
        "is_final",
        "generatedtext",
    )


def resume_enrichment(
    spark: SparkSession, folder: str, chat: ChatModel = OFFLINE_CHAT
) -> DataFrame:
    """Return each name's summary from its latest usable saved call, falling back to a new call."""
    dataset = Dataset(spark, folder)
    summarizer = _summarizer(spark, chat)
    return summaries.resume(
        dataset.touchpoints(), dataset.read("chat_responses"), summarizer, RUN_ID
    )


def refresh_changed_customers(
    spark: SparkSession, folder: str, chat: ChatModel = OFFLINE_CHAT
) -> DataFrame:
    """Refresh only the names with new touchpoint events and return all stored summaries."""
    dataset = Dataset(spark, folder)
    current_summaries = CurrentSummaries(
        dataset.touchpoints(), _summarizer(spark, chat)
    )
    current_summaries.initialize(RUN_ID)
    return current_summaries.refresh(dataset.read("touchpoint_events"), NEXT_RUN_ID)


def illustrate_summaries(
    spark: SparkSession, folder: str, image: ImageModel = OFFLINE_IMAGE
) -> DataFrame:
    """Generate a new image for each distinct stored summary, or report why none was generated."""
    feedback = Dataset(spark, folder).feedback()
    work_folder = scratch_folder(spark, "pictures")
    return illustrate_stored(feedback, work_folder, RUN_ID, image)


def illustrate_with_hosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Those pictures by the service in ``spark.touchloom.image.*``, within its rate limit.

    Answers are kept in a lasting folder. Addresses expire, so they are reused only under the same
    ``spark.touchloom.image.runId``, by default the day. Without such a service, no summary has an
    address and the outcome is 'not_configured'.
    """
    feedback = Dataset(spark, folder).feedback()
    try:
        image = configured_image(spark)
    except NotConfiguredError as error:
        return distinct_summaries(feedback).withColumns(
            _empty_result_columns("imageurl", error)
        )
    run_id = spark.conf.get(
        "spark.touchloom.image.runId", f"{datetime.now(UTC):%Y-%m-%d}"
    )
    outcomes = illustrate_stored(
        feedback, persistent_folder(spark, "hosted-pictures"), run_id, image
    )
    return outcomes.withColumn("model", F.lit(image.name))


def archive_images(
    spark: SparkSession,
    folder: str,
    address: str = "https://archive.invalid/",
    fetcher: Fetcher = offline_fetcher(CLOCK),
) -> DataFrame:
    """Archive the feedback images and return the feedback table with the archived URLs."""
    feedback = Dataset(spark, folder).feedback()
    work_folder = scratch_folder(spark, "archive")
    archive = pictures.Archive(f"{work_folder}/pictures", address)
    return pictures.archive_images(
        feedback, f"{work_folder}/feedback", work_folder, RUN_ID, archive, fetcher
    )


def erase_customers(
    spark: SparkSession, folder: str, chat: ChatModel = OFFLINE_CHAT
) -> DataFrame:
    """Apply the erasure requests and return the union of the four resulting PII tables."""
    dataset = Dataset(spark, folder)
    output_folder = scratch_folder(spark, "erased")
    tables = {name: dataset.read(name) for name in erasure.PII_TABLES}
    report = erasure.erase_customers(
        dataset.read("erasure_requests"), tables, output_folder, chat
    )
    column_mapping = dict.fromkeys(
        ["description", "generatedtext", "response"], "content"
    )
    column_mapping["regarding"] = "customer"
    normalized_dfs = (
        df.withColumnsRenamed(column_mapping).withColumn("table_name", F.lit(name))
        for name, df in report.tables.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), normalized_dfs
    )
    return combined_df.select(
        "table_name", "call_id", "customerid", "customer", "content"
    )


def refresh_images(
    spark: SparkSession,
    folder: str,
    image: ImageModel = OFFLINE_IMAGE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Regenerate images with missing or expired URLs and return the updated feedback table."""
    feedback = Dataset(spark, folder).feedback()
    work_folder = scratch_folder(spark, "pictures")
    return upkeep.refresh_images(
        feedback, f"{work_folder}/feedback", work_folder, RUN_ID, image, clock
    )


def first_model_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary or image URL from each saved call, or the reason it is missing."""
    dataset = Dataset(spark, folder)
    chat_results, image_results = (
        calls.parse_call_results(dataset.read(f"{kind}_responses"), kind).select(
            "model_kind", "call_id", "outcome", "result_text"
        )
        for kind in ("chat", "image")
    )
    return chat_results.unionByName(image_results)


def model_usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily model call, failure and token counts for monitoring cost and rate limits."""
    dataset = Dataset(spark, folder)
    return usage.daily_usage(
        dataset.read("chat_responses"), dataset.read("image_responses")
    )


def model_rate_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's peak calls and tokens per minute, for choosing a rate limit."""
    dataset = Dataset(spark, folder)
    return usage.peak_rates(
        dataset.read("chat_responses"), dataset.read("image_responses")
    )


def model_retry_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of unsuccessful chat calls per customer, for tuning the retry limit."""
    return usage.retry_chains(Dataset(spark, folder).read("chat_responses"))


def _enrich(
    spark: SparkSession,
    folder: str,
    chat: ChatModel,
    image: ImageModel,
    build: HistoryBuilder,
) -> DataFrame:
    touchpoints = Dataset(spark, folder).touchpoints()
    work_folder = scratch_folder(spark, "enrichment")
    stream = FolderStream(spark, f"{work_folder}/stream")
    return enrich(
        touchpoints, stream, work_folder, RUN_ID, chat, image, histories=build
    ).feedback


def _summarizer(spark: SparkSession, chat: ChatModel) -> Summarizer:
    return Summarizer(chat, scratch_folder(spark, "summaries"))


def _empty_result_columns(
    result_column: str, error: NotConfiguredError
) -> dict[str, Column]:
    logger.warning("No model is called, as %s", error)
    null_string = F.lit(None).cast("string")
    status_columns = {
        "outcome": F.lit("not_configured"),
        "attempts": F.lit(0),
        "error": F.lit(str(error)),
    }
    return {result_column: null_string, **status_columns, "model": null_string}
