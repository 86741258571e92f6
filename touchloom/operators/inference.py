"""Batch inference: summarize histories of any length and generate images from the summaries."""

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.clock import floor_div
from touchloom.functions.prompts import PromptTemplate
from touchloom.functions.responses import CHAT_TEXT_PATH, IMAGE_URL_PATH
from touchloom.models import ChatModel, ImageModel
from touchloom.operators.answers import OUTCOME_COLUMNS, ResponseCache
from touchloom.operators.histories import concat_ordered, split
from touchloom.operators.lookup import LookupTable

# Maximum history characters per row when building requests. Does not affect the model calls.
PIECE_CHARS = 4_000_000

# Columns that vary between the chunks and partial summaries of the same history.
_PIECE_COLUMNS = {
    "piece_no",
    "input_count",
    "history",
    "failure",
    "generatedtext",
    "is_final",
}

# Maximum output-to-input length ratio per level. Above it, summarization would not converge.
_LEAST_PROGRESS = 0.9
_TOO_WORDY = {
    "generatedtext": None,
    "outcome": "error",
    "attempts": 1,
    "error": "The summaries are hardly shorter than their input",
}


def piece_chars(chat: ChatModel) -> int:
    """Return the history chunk length that :func:`summarize` expects for the given model."""
    return chat.split_above or PIECE_CHARS


def summarize(
    pieces: DataFrame, chat: ChatModel, cache: ResponseCache, template: PromptTemplate
) -> DataFrame:
    """Return one row per history with its ``generatedtext``, outcome and number of ``calls``.

    Each history takes one call, whose task streams the chunks in order as the client consumes
    them. Multiple calls are made only if the model sets ``split_above``.
    """
    if chat.split_above:
        return _summarize_hierarchically(pieces, chat, cache, template)
    part_no = F.when(F.length("history") < F.col("history_chars"), F.col("piece_no"))
    request = _chat_request(chat, template, F.col("history_chars"))
    requests_df = pieces.withColumns({"request": request, "part_no": part_no})
    responses_df = _cache_for_level(cache, 1).ask(
        requests_df.drop("history", "piece_no"), chat, CHAT_TEXT_PATH
    )
    summaries_df = responses_df.withColumnRenamed("result", "generatedtext")
    return summaries_df.withColumn("calls", F.lit(1).cast("bigint"))


def _summarize_hierarchically(
    pieces: DataFrame, chat: ChatModel, cache: ResponseCache, template: PromptTemplate
) -> DataFrame:
    """Summarize chunks and re-chunk the summaries by length until one per history remains.

    The entire history fails if any of its calls fails or its summaries do not shrink enough.
    """
    keys, completed_dfs = _history_columns(pieces), []
    response = F.struct(*_TOO_WORDY)
    convergence_error = F.struct(
        *(F.lit(value).alias(name) for name, value in _TOO_WORDY.items())
    )
    max_output_chars = F.greatest(
        _LEAST_PROGRESS * F.sum("read"), F.lit(chat.split_above)
    )
    final_result = F.coalesce(
        F.min(F.when(F.col("outcome") != "ok", response)),
        F.when(F.count("*") == 1, F.min(response)),
        F.when(
            F.sum(F.length("generatedtext") + 1) > max_output_chars, convergence_error
        ),
    )
    pieces = pieces.withColumn("calls", F.lit(0))
    for level in count(1):
        chunks_df = pieces.withColumn("read", F.length("history"))
        responses_df = summarize_chunks(chunks_df, chat, cache, template, level)
        call_count = (F.max("calls") + F.count("*")).alias("calls")
        status_lookup = LookupTable(
            responses_df.groupBy(*keys).agg(call_count, final_result.alias("ending")),
            keys,
        )
        completed_df = status_lookup.table.filter("ending IS NOT NULL")
        completed_dfs.append(completed_df.select(*keys, "ending.*", "calls"))
        if status_lookup.table.filter("ending IS NULL").isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        pending_df = status_lookup.join(responses_df.drop("calls")).filter(
            "ending IS NULL"
        )
        pending_df = pending_df.withColumn(
            "item", F.concat("generatedtext", F.lit("\n"))
        )
        pieces = split(pending_df, [*keys, "calls"], chat.split_above, ["piece_no"])


def summarize_chunks(
    pieces: DataFrame,
    chat: ChatModel,
    cache: ResponseCache,
    template: PromptTemplate,
    level: int,
) -> DataFrame:
    """Summarize each chunk, replacing ``history`` with ``generatedtext`` and the call outcome."""
    request = _chat_request(chat, template, F.length("history"))
    requests_df = pieces.withColumn(
        "request", F.when(F.col("history").isNotNull(), request)
    )
    responses_df = _cache_for_level(cache, level).ask(
        requests_df.drop("history"), chat, CHAT_TEXT_PATH, ["piece_no"]
    )
    if "failure" in pieces.columns:
        propagated_outcome = {
            name: F.coalesce(f"failure.{name}", name) for name in OUTCOME_COLUMNS
        }
        responses_df = responses_df.withColumns(propagated_outcome).drop("failure")
    return responses_df.withColumnRenamed("result", "generatedtext")


def _chat_request(
    chat: ChatModel, template: PromptTemplate, history_chars: Column
) -> Column:
    return F.struct(
        template.instruction("customer").alias("instruction"),
        F.array("history").alias("pieces"),
        history_chars.alias("history_chars"),
        F.lit(chat.max_tokens).alias("max_tokens"),
        F.col("customerid").alias("customer_id"),
    )


def _cache_for_level(cache: ResponseCache, level: int) -> ResponseCache:
    """Return a per-level cache, so small levels do not scan the entries of large ones."""
    return replace(cache, folder=f"{cache.folder}/level-{level}")


def mark_final(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Add ``is_final``, which is true when a summary is the only one for its history."""
    merge_window = Window.partitionBy(
        *_history_columns(summaries), floor_div(F.col("piece_no"), fan_in)
    )
    return summaries.withColumn("is_final", F.max("piece_no").over(merge_window) == 0)


def merge_summaries(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Concatenate every ``fan_in`` partial summaries into one chunk for the next level.

    If an input summary failed, the chunk gets null text and that call's ``failure``, so the
    entire history fails with the original error.
    """
    failure = F.min(F.when(F.col("outcome") != "ok", F.struct(*OUTCOME_COLUMNS)))
    merged_text = concat_ordered("generatedtext", ["position"], "\n")
    return (
        summaries.filter("NOT is_final")
        .withColumnRenamed("piece_no", "position")
        .groupBy(
            *_history_columns(summaries),
            floor_div(F.col("position"), fan_in).alias("piece_no"),
        )
        .agg(
            F.count("*").alias("input_count"),
            F.when(failure.isNull(), merged_text).alias("history"),
            failure.alias("failure"),
        )
    )


def _history_columns(pieces: DataFrame) -> list[str]:
    return [
        name
        for name in pieces.columns
        if name not in {*_PIECE_COLUMNS, *OUTCOME_COLUMNS}
    ]


def generate_images(
    summaries: DataFrame, image: ImageModel, cache: ResponseCache
) -> DataFrame:
    """Generate an image from each row's ``generatedtext``, adding ``imageurl`` and the outcome."""
    request = F.struct(
        F.col("generatedtext").alias("prompt"), F.lit(image.size).alias("size")
    )
    requests_df = summaries.withColumn("request", request)
    responses_df = cache.ask(
        requests_df, image, IMAGE_URL_PATH, summaries.drop("generatedtext").columns
    )
    is_url_empty = F.col("result") == ""
    return responses_df.withColumns(
        {
            "imageurl": F.nullif("result", F.lit("")),
            "outcome": F.when(is_url_empty, "no_choice").otherwise(F.col("outcome")),
        }
    ).drop("result")
