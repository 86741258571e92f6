"""Parse raw model call logs written by a gateway or a previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.responses import (
    CHAT_TEXT_PATH,
    HTTP_OK,
    IMAGE_URL_PATH,
    valid_json_or_null,
)
from touchloom.operators.ordered import first_per_group

CALL_ORDER = ("called_at", "call_id")

_RESULT_PATHS = {"chat": CHAT_TEXT_PATH, "image": IMAGE_URL_PATH}


def with_body(calls: DataFrame) -> DataFrame:
    """Add ``body``: the response if the call succeeded and returned a single JSON object."""
    body = F.when(
        F.col("http_status") == HTTP_OK, valid_json_or_null(F.col("response"))
    )
    return calls.withColumn("body", body)


def parse_call_results(calls: DataFrame, model_kind: str) -> DataFrame:
    """Deduplicate 'chat' or 'image' calls and extract the first result of each as ``result_text``.

    The ``outcome`` column is 'ok' or the reason there is no result: 'timeout', 'http_error',
    'malformed' or 'empty'.
    """
    result = F.nullif(F.get_json_object("body", _RESULT_PATHS[model_kind]), F.lit(""))
    outcome = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.col("body").isNull(), "malformed")
        .when(F.col("result_text").isNull(), "empty")
        .otherwise("ok")
    )
    return (
        with_body(calls)
        .withColumn("result_text", result)
        .withColumns({"model_kind": F.lit(model_kind), "outcome": outcome})
        .drop("response", "body")
        .dropDuplicates(["call_id"])
    )


def get_latest_results(calls: DataFrame, model_kind: str, key: str) -> DataFrame:
    """Return the latest successful call for each value of ``key``."""
    successful_calls = parse_call_results(calls, model_kind).filter("outcome = 'ok'")
    return first_per_group(
        successful_calls, [key], [F.desc(name) for name in CALL_ORDER]
    )


def assemble_feedback(chat_calls: DataFrame, image_calls: DataFrame) -> DataFrame:
    """Build one feedback row per chat call, joined to its latest generated image.

    ``reject_reason`` is null if the row is complete, else 'no_name', 'no_summary' or 'no_image'.
    """
    summaries = parse_call_results(chat_calls, "chat").select(
        "call_id", "customer", "customerid", F.col("result_text").alias("generatedtext")
    )
    images = get_latest_results(image_calls, "image", "chat_call_id").select(
        F.col("chat_call_id").alias("call_id"), F.col("result_text").alias("imageurl")
    )
    reason = (
        F.when(F.col("customer").isNull(), "no_name")
        .when(F.col("generatedtext").isNull(), "no_summary")
        .when(F.col("imageurl").isNull(), "no_image")
    )
    return summaries.join(images, "call_id", "left").withColumn("reject_reason", reason)
