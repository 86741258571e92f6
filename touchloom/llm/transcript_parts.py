"""Parse multipart transcripts as a whole without loading a full transcript into any one task.

Each row has a key, a ``part`` number unique within that key, and a ``transcript`` of consecutive
complete lines. Only a small summary of each part is combined across parts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.distribute import materialize
from touchloom.llm.texts import make_batch_udf
from touchloom.llm.transcript_lines import Lines
from touchloom.llm.transcripts import ROLES, RoleModel, parse_transcripts
from touchloom.operators.lookup import LookupTable

_CONTEXT_SCHEMA = "struct<before: string, after: string, state: long>"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def with_context(parts: DataFrame, key_col: str) -> DataFrame:
    """Add a ``context`` column to each part. It is null for single-part transcripts.

    The ``before`` and ``after`` fields summarize the other parts in a few lines that capture the
    marker style, speaker order, any open code block and any preceding blank line. If ``line_roles``
    is present, ``state`` is the labelled state at the end of the preceding parts, used in training.
    """
    text = F.coalesce("transcript", F.lit(""))
    whitespace = F.lit(_WHITE_SPACE)
    labels = (
        F.col("line_roles") if "line_roles" in parts.columns else F.array(F.lit(""))
    )
    last_line_idx = F.regexp_count(F.rtrim(text, whitespace), F.lit("\n"))
    summaries = parts.select(
        F.col(key_col).alias("key"),
        "part",
        F.regexp_count(text, F.lit("(?:^|\n)```")).alias("fences"),
        (F.btrim(F.substring_index(text, "\n", -1), whitespace) != "").alias(
            "ends_in_text"
        ),
        F.try_element_at(F.array_compact(labels), F.lit(-1)).alias("role"),
        F.when(
            F.btrim(text, whitespace) != "", F.get(labels, last_line_idx).isNull()
        ).alias("goes_on"),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ends_in_text, role, is_continuation = (
        F.last(name, ignorenulls=True).over(preceding_window)
        for name in ("ends_in_text", "role", "goes_on")
    )
    fences_before = F.zeroifnull(F.sum("fences").over(preceding_window))
    context = F.struct(
        F.concat_ws(
            "",
            F.when(fences_before % 2 == 1, "```\n"),
            F.when(ends_in_text, "."),
            F.lit("\n"),
        ),
        F.when(
            F.sum("fences").over(key_window) > fences_before + F.col("fences"), "\n```"
        ),
        2 * (F.array_position(F.lit(list(ROLES)), role) - 1)
        + is_continuation.cast("int"),
    )
    context = F.when(
        F.count("*").over(key_window) > 1, context.cast(_CONTEXT_SCHEMA)
    ).alias("context")
    part_contexts = summaries.select("key", "part", context).filter(
        "context IS NOT NULL"
    )
    context_lookup = LookupTable(part_contexts, ["key", "part"])
    parts = parts.drop("context")
    if not context_lookup.row_count:
        return parts.withColumn("context", F.lit(None).cast(_CONTEXT_SCHEMA))

    multipart_df = context_lookup.join(
        parts.select(F.col(key_col).alias("key"), "part", "transcript"), "inner"
    )
    markers_udf = make_batch_udf(_deciding_markers, "string")
    part_markers = multipart_df.select(
        "key", "part", markers_udf(F.struct("transcript", "context")).alias("markers")
    )
    merged_markers = part_markers.groupBy("key").agg(
        F.array_join(_collect_in_part_order("markers"), "").alias("transcript")
    )
    udf_input = F.struct(
        "transcript", F.lit(None).cast(_CONTEXT_SCHEMA).alias("context")
    )
    speaker_lookup = LookupTable(
        merged_markers.select("key", markers_udf(udf_input).alias("markers")), ["key"]
    )
    context = F.col("context").withField(
        "before", F.concat("markers", "context.before")
    )
    enriched_contexts = speaker_lookup.join(context_lookup.table).select(
        "key", "part", context.alias("context")
    )
    return LookupTable(enriched_contexts, ["key", "part"]).join(
        parts, on=[key_col, "part"]
    )


def parse_parts(
    parts: DataFrame, key_col: str, model: RoleModel | None = None
) -> DataFrame:
    """Add the ``turns`` that start in each part to the output of :func:`with_context`.

    Ordered by ``part``, the turns match :func:`parse_transcripts` on the full transcript, except
    for tie-breaking among equally likely paths. A turn that spans parts is returned in full.
    """
    model = model or RoleModel.from_counts()
    single_part_df = parse_transcripts(parts.filter("context IS NULL"), model)
    parts = parts.filter("context IS NOT NULL").drop("turns")
    if parts.isEmpty():
        return single_part_df

    lines = F.struct("transcript", "context").alias("lines")
    multipart_df = parts.select(
        F.col(key_col).alias("key"), "part", lines, F.struct("*").alias("row")
    )
    scored_parts = multipart_df.withColumn(
        "passages", make_batch_udf(model.passages, "array<double>")("lines")
    )
    best_paths = (
        scored_parts.filter(F.array_max("passages") > float("-inf"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("part")).alias("part"),
            _collect_in_part_order("passages").alias("all"),
        )
        .withColumn("ends", make_batch_udf(model.ends, "array<long>")("all"))
    )
    boundary_lookup = LookupTable(
        best_paths.select("key", F.inline(F.arrays_zip("part", "ends"))),
        ["key", "part"],
    )
    segment_udf = make_batch_udf(
        model.pieces, "array<struct<role: string, text: string>>"
    )
    segments = segment_udf(F.struct("lines.transcript", "lines.context", "ends")).alias(
        "pieces"
    )
    return single_part_df.unionByName(
        _merge_turn_continuations(
            materialize(
                boundary_lookup.join(multipart_df).select(
                    "key", "part", "row", segments
                )
            )
        )
    )


def _merge_turn_continuations(parts: DataFrame) -> DataFrame:
    """Append each segment with a null role to the turn it continues from an earlier part."""
    parts = parts.withColumn(
        "turns", F.filter("pieces", lambda segment: segment["role"].isNotNull())
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_segment = F.col("pieces")[0]
    continuations = parts.select(
        "key",
        "part",
        F.when(
            first_segment["role"].isNull(), F.concat(F.lit("\n"), first_segment["text"])
        ).alias("rest"),
        F.when(F.size("turns") > 0, F.col("part")).alias("owner"),
    )
    continuations = continuations.withColumn(
        "owner", F.max("owner").over(preceding_window)
    ).filter("rest IS NOT NULL")
    continuations = continuations.groupBy("key", "owner").agg(
        F.array_join(_collect_in_part_order("rest"), "").alias("rest")
    )

    def finalize_turn(turn: Column, index: Column) -> Column:
        text = F.concat_ws(
            "", turn["text"], F.when(index == F.size("turns") - 1, F.col("rest"))
        )
        return turn.withField("text", F.btrim(text, F.lit(_WHITE_SPACE)))

    joined = LookupTable(continuations, ["key", "owner"]).join(
        parts, on=["key", "part"]
    )
    return joined.select("row.*", F.transform("turns", finalize_turn).alias("turns"))


def _collect_in_part_order(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("part", col_name)))[col_name]


def _deciding_markers(parts: pa.StructArray) -> Iterator[pa.Array]:
    yield Lines.within(
        parts.field("transcript"), parts.field("context")
    ).deciding_markers()
