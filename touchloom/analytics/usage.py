"""Cost, rate limit and retry metrics computed from the model call logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.clock import utc_date, whole_seconds_between
from touchloom.functions.responses import (
    CHAT_FINISH_REASON_PATH,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    token_usage,
)
from touchloom.operators.calls import CALL_ORDER, parse_call_results, with_body
from touchloom.operators.ordered import (
    with_preceding_aggregates,
    range_partition_and_sort,
)


def daily_usage(chat_calls: DataFrame, image_calls: DataFrame) -> DataFrame:
    """Aggregate call, failure and token counts by UTC date and model kind."""
    status = F.col("http_status")
    return (
        _calls_with_token_usage(chat_calls, image_calls)
        .groupBy(utc_date("called_at").alias("call_date"), "model_kind")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~status.eqNullSafe(HTTP_OK)).alias("failed"),
            F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("completion_tokens").alias("completion_tokens"),
            F.count_if("hit_token_cap").alias("hit_token_cap"),
        )
    )


def peak_rates(
    chat_calls: DataFrame, image_calls: DataFrame, seconds: int = 60
) -> DataFrame:
    """Return peak calls and tokens in a sliding window of ``seconds``, by UTC date and model kind.

    These metrics are comparable to a service's rate limits. Each window is attributed to the date
    it ends on. Calls are pre-aggregated per second, which bounds the size of a window partition.
    """
    per_second = (
        _calls_with_token_usage(chat_calls, image_calls)
        .groupBy("model_kind", F.unix_seconds("called_at").alias("second"))
        .agg(
            F.count("*").alias("calls"),
            F.sum(F.col("prompt_tokens") + F.col("completion_tokens")).alias("tokens"),
        )
    )
    event_date = utc_date(F.timestamp_seconds("second"))
    last_window_date = utc_date(F.timestamp_seconds(F.col("second") + seconds - 1))
    window = Window.partitionBy("call_date", "model_kind").orderBy("second")
    window = window.rangeBetween(1 - seconds, 0)
    return (
        per_second.withColumn(
            "call_date", F.explode(F.sequence(event_date, last_window_date))
        )
        .withColumns({name: F.sum(name).over(window) for name in ("calls", "tokens")})
        .filter(F.col("call_date") == event_date)
        .groupBy("call_date", "model_kind")
        .agg(F.max("calls").alias("peak_calls"), F.max("tokens").alias("peak_tokens"))
    )


def retry_chains(chat_calls: DataFrame) -> DataFrame:
    """Group each customer's consecutive failed chat calls into chains ending at the next success.

    ``is_answered`` is false if the chain has not produced a summary yet.
    """
    calls = parse_call_results(chat_calls, "chat").select(
        "customerid", *CALL_ORDER, (F.col("outcome") == "ok").alias("is_answer")
    )
    sorted_calls = range_partition_and_sort(calls, ["customerid"], CALL_ORDER)
    running_totals = {"earlier_answers": F.col("is_answer").cast("int")}
    return (
        with_preceding_aggregates(
            sorted_calls, ["customerid"], CALL_ORDER, totals=running_totals
        )
        .groupBy("customerid", "earlier_answers")
        .agg(
            F.min(F.struct(*CALL_ORDER))["call_id"].alias("first_call_id"),
            F.min("called_at").alias("started_at"),
            F.count_if(~F.col("is_answer")).alias("fruitless_calls"),
            F.max("is_answer").alias("is_answered"),
            whole_seconds_between(F.min("called_at"), F.max("called_at")).alias(
                "lasted_seconds"
            ),
        )
        .filter("fruitless_calls > 0")
        .drop("earlier_answers")
    )


def _calls_with_token_usage(chat_calls: DataFrame, image_calls: DataFrame) -> DataFrame:
    """Union and deduplicate chat and image calls, defaulting missing token counts to 0."""
    common_columns = ["call_id", "called_at", "http_status"]
    chats = with_body(chat_calls).withColumn("usage", token_usage(F.col("body")))
    chats = chats.select(
        *common_columns,
        F.lit("chat").alias("model_kind"),
        "usage.*",
        (F.get_json_object("body", CHAT_FINISH_REASON_PATH) == "length").alias(
            "hit_token_cap"
        ),
    )
    images = image_calls.select(*common_columns, F.lit("image").alias("model_kind"))
    return (
        chats.unionByName(images, allowMissingColumns=True)
        .fillna(0, ["prompt_tokens", "completion_tokens"])
        .dropDuplicates(["model_kind", "call_id"])
    )
