"""Build customer histories by concatenating labelled touchpoint descriptions in order.

A catch-all account's history can be too large for a single row, task or model, so histories are
always returned as bounded chunks, numbered from 0 in ``piece_no``. Concatenating the chunks in
order gives the full text. Nearly every customer has exactly one chunk.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.clock import floor_div, parse_entry_time
from touchloom.functions.prompts import DEFAULT_PROMPT_TEMPLATE, PromptTemplate
from touchloom.functions.text import split_into_chunks, null_to_empty
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import (
    SLICE_COLUMN,
    with_preceding_aggregates,
    range_partition_and_sort,
    top_n_per_group,
)
from touchloom.operators.packing import pack_in_order
from touchloom.operators.touchpoints import roll_up
from touchloom.session import checkpoint, shuffle_partitions

# Touchpoint columns required to build histories.
HISTORY_INPUT_COLUMNS = ("regarding", "customerid", "description")

# Practical maximum length of a chunk stored as a single Parquet value.
STORED_CHUNK_CHARS = 2_000_000

_PROMPT_METADATA_COLUMNS = ["regarding", "item_count", "prompt_chars"]


def histories_by_name(
    touchpoints: DataFrame,
    max_chars: int,
    wording: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Return history chunks per name, with items sorted by text and the maximum customer ID.

    Rows with a null name belong to unrelated customers, so their group gets an empty history.
    """
    item = F.when(F.col("regarding").isNotNull(), wording.item("description"))
    items_df = touchpoints.select("regarding", "customerid", item.alias("item"))
    chunks_df = chunk_by_length(
        items_df, ["regarding"], {"customerid": F.max("customerid")}, max_chars
    )
    return chunks_df.withColumn("customer", null_to_empty("regarding"))


def histories_by_id(
    touchpoints: DataFrame,
    max_chars: int,
    wording: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Return history chunks per customer ID, labelled with its lexicographically greatest name."""
    items_df = touchpoints.select(
        "regarding", "customerid", wording.item("description").alias("item")
    )
    chunks_df = chunk_by_length(
        items_df, ["customerid"], {"regarding": F.max("regarding")}, max_chars
    )
    return chunks_df.withColumn("customer", null_to_empty("regarding"))


def repeated_histories(
    touchpoints: DataFrame,
    max_chars: int,
    wording: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Build histories that repeat each name's ``max(description)`` once per touchpoint.

    This reproduces feedback that was generated that way; the model sees no other activity. The
    null-name group takes its item count from the rows whose name is ''.
    """
    named_count = F.when(F.col("regarding").isNotNull(), F.col("touchpoints"))
    rollup_df = roll_up(touchpoints).select(
        "regarding",
        null_to_empty("regarding").alias("customer"),
        "customerid",
        "touchpoints",
        wording.item("description").alias("item"),
        F.zeroifnull(
            F.sum(named_count).over(Window.partitionBy(null_to_empty("regarding")))
        ).alias("item_count"),
    )
    item_chars = F.length("item").cast("bigint")
    item_count = F.col("item_count")
    items_per_block = F.greatest(floor_div(F.lit(max_chars), item_chars), F.lit(1))
    last_block = F.greatest(floor_div(item_count - 1, items_per_block), F.lit(0))
    repeat_count = F.least(
        items_per_block, item_count - F.col("block") * items_per_block
    ).cast("int")
    chunks_per_block = floor_div(item_chars - 1, max_chars) + 1
    blocks_per_range = F.ceil(F.sqrt(last_block + 1))
    range_starts = F.sequence(F.lit(0), last_block, blocks_per_range)
    block_ids = F.sequence(
        "first", F.least(F.col("first") + blocks_per_range - 1, last_block)
    )
    # Repartition the block ranges before expanding them into text, to keep the shuffle small.
    return (
        rollup_df.withColumn("first", F.explode(range_starts))
        .repartition(shuffle_partitions(touchpoints.sparkSession), "regarding", "first")
        .withColumn("block", F.explode(block_ids))
        .select(
            "*",
            F.posexplode(split_into_chunks(F.repeat("item", repeat_count), max_chars)),
        )
        .select(
            *rollup_df.drop("item").columns,
            (item_chars * item_count).alias("history_chars"),
            (F.col("block") * chunks_per_block + F.col("pos")).alias("piece_no"),
            F.col("col").alias("history"),
        )
    )


def chunk_by_length(
    items: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Column],
    max_chars: int,
    order_by: Sequence[str] = ("item",),
) -> DataFrame:
    """Concatenate each group's ``item`` values into chunks of at most ``max_chars``.

    Every chunk includes its group's ``extra_aggs``, ``touchpoints``, ``item_count`` and
    ``history_chars``. Group lengths are computed first: groups that fit in one chunk are
    aggregated in a single shuffle, and only oversized groups go through the slower :func:`split`.
    ``items`` is scanned up to three times, so checkpoint it if it is expensive to compute.
    """
    agg_exprs = [
        *(expr.alias(name) for name, expr in extra_aggs.items()),
        F.count("*").alias("touchpoints"),
        F.count("item").alias("item_count"),
        F.zeroifnull(F.sum(F.length("item"))).alias("history_chars"),
    ]

    def build_single_chunks(df: DataFrame) -> DataFrame:
        histories_df = df.groupBy(*keys).agg(
            *agg_exprs, concat_ordered("item", order_by).alias("history")
        )
        return histories_df.withColumn("piece_no", F.lit(0).cast("bigint"))

    lengths_df = items.groupBy(*keys).agg(F.sum(F.length("item")).alias("chars"))
    oversized_keys = LookupTable(
        lengths_df.filter(F.col("chars") > max_chars).select(*keys), keys
    )
    if oversized_keys.row_count == 0:
        return build_single_chunks(items)
    oversized_df = checkpoint(oversized_keys.join(items, "semi"))
    stats_lookup = LookupTable(oversized_df.groupBy(*keys).agg(*agg_exprs), keys)
    chunks_df = stats_lookup.join(
        split(oversized_df, keys, max_chars, order_by), "inner"
    )
    return build_single_chunks(oversized_keys.join(items, "anti")).unionByName(
        chunks_df
    )


def split(
    items: DataFrame,
    keys: Sequence[str],
    max_chars: int,
    order_by: Sequence[str] = ("item",),
) -> DataFrame:
    """Pack items into chunks in order, splitting an item only if it exceeds ``max_chars``."""
    columns = dict.fromkeys([*keys, *order_by, "item"])
    sorted_df = range_partition_and_sort(
        items.filter("item IS NOT NULL").select(*columns), keys, order_by
    )
    fragments_df = sorted_df.select(
        *keys,
        SLICE_COLUMN,
        F.explode(split_into_chunks(F.col("item"), max_chars)).alias("text"),
    ).withColumn("chars", F.length("text"))
    return (
        pack_in_order(fragments_df, keys, "chars", max_chars)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy(*keys, F.col("batch_no").alias("piece_no"))
        .agg(concat_ordered("text", ["position"]).alias("history"))
    )


def chunk_by_count(items: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Build chunks of up to ``size`` items sorted by text, with the count in ``input_count``."""
    sorted_df = range_partition_and_sort(items.select(*keys, "item"), keys, ["item"])
    ranked_df = with_preceding_aggregates(
        sorted_df, keys, ["item"], totals={"position": F.lit(1)}
    )
    return ranked_df.groupBy(
        *keys, floor_div(F.col("position"), size).alias("piece_no")
    ).agg(
        F.count("*").alias("input_count"),
        concat_ordered("item", ["item"], "\n").alias("history"),
    )


def concat_ordered(
    text_col: str, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Return an aggregate that concatenates strings in order. Use only on bounded-size groups."""
    if list(order_by) == [text_col]:
        return F.concat_ws(separator, F.sort_array(F.collect_list(text_col)))
    return F.concat_ws(
        separator, F.sort_array(F.collect_list(F.struct(*order_by, text_col)))[text_col]
    )


def get_named_items(
    touchpoints: DataFrame, wording: PromptTemplate = DEFAULT_PROMPT_TEMPLATE
) -> DataFrame:
    """Return the touchpoints with a non-null name, adding the formatted history ``item``."""
    named_df = touchpoints.filter("regarding IS NOT NULL")
    return named_df.withColumn("item", wording.item("description"))


def truncate_to_budget(
    touchpoints: DataFrame,
    max_items: int,
    max_chars: int,
    wording: PromptTemplate = DEFAULT_PROMPT_TEMPLATE,
) -> DataFrame:
    """Keep each name's latest items within both limits, so the history fits one model call.

    Items without a parseable timestamp are treated as oldest. If the latest item alone exceeds
    ``max_chars``, it is truncated. ``was_cut`` indicates whether any text was dropped.
    """
    items_df = get_named_items(touchpoints, wording).select(
        "regarding", parse_entry_time(F.col("entrytime")).alias("entry"), "item"
    )
    order_by = [F.desc_nulls_last("entry"), "item"]
    latest_df = top_n_per_group(items_df, ["regarding"], order_by, max_items, "place")
    running_window = Window.partitionBy("regarding").orderBy("place")
    truncated_df = (
        latest_df.withColumn("chars", F.sum(F.length("item")).over(running_window))
        .filter((F.col("chars") <= max_chars) | (F.col("place") == 1))
        .groupBy("regarding")
        .agg(
            F.substring(concat_ordered("item", ["place"]), 1, max_chars).alias(
                "history"
            ),
            F.max("place").alias("items_kept"),
            F.max("chars").alias("chars"),
        )
    )
    totals_df = items_df.groupBy("regarding").agg(F.count("*").alias("items_total"))
    is_truncated = (F.col("items_kept") < F.col("items_total")) | (
        F.col("chars") > max_chars
    )
    return truncated_df.join(totals_df, "regarding").select(
        "regarding",
        "history",
        "items_total",
        "items_kept",
        is_truncated.alias("was_cut"),
    )


def compute_prompt_checksums(prompts: DataFrame) -> DataFrame:
    """Compute the length and MD5 of each name's full prompt (instruction, newline, history).

    MD5 must be computed sequentially, so the chunks of a long prompt are streamed through the
    hash in order, a few at a time, without being concatenated.
    """
    prefix = F.when(
        F.col("piece_no") == 0, F.concat("instruction", F.lit("\n"))
    ).otherwise("")
    chunks_df = prompts.select(
        "regarding",
        "item_count",
        (F.length("instruction") + 1 + F.col("history_chars")).alias("prompt_chars"),
        "piece_no",
        F.concat(prefix, "history").cast("binary").alias("text"),
        "is_whole",
    )
    single_chunk_df = chunks_df.filter("is_whole").select(
        *_PROMPT_METADATA_COLUMNS, F.md5("text").alias("prompt_md5")
    )
    multi_chunk_df = (
        chunks_df.filter("NOT is_whole")
        .repartition("regarding")
        .sortWithinPartitions("regarding", "piece_no")
        .mapInArrow(_hash_in_order, single_chunk_df.schema)
    )
    return single_chunk_df.unionByName(multi_chunk_df)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(row_idx, 1)
        for batch in batches
        for row_idx in range(batch.num_rows)
    )
    for _, prompt_chunks in groupby(
        chunks, key=lambda chunk: chunk["regarding"][0].as_py()
    ):
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in prompt_chunks:
            digest.update(chunk["text"][0].as_buffer())
        yield chunk.select(_PROMPT_METADATA_COLUMNS).append_column(
            "prompt_md5", [digest.hexdigest()]
        )
