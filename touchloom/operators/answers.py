"""Call models from Spark and cache the responses to avoid paying for duplicate calls.

Spark recomputes a lazy DataFrame for every action, which would repeat every call. Calls are
therefore only made during a write, and all downstream steps read the written output.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.responses import valid_json_or_null
from touchloom.functions.text import fingerprint
from touchloom.models.caller import ModelClient
from touchloom.models.interface import CallPolicy, Service
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import first_per_group
from touchloom.session import checkpoint_with_metrics, materialize_with_metrics
from touchloom.sources import files

OUTCOME_COLUMNS = ("outcome", "attempts", "error")

_REPLY_SCHEMA = "struct<response: string, attempts: int, error: string>"
_REPLY_ARROW_TYPE = pa.struct(
    {"response": pa.string(), "attempts": pa.int32(), "error": pa.string()}
)
_CACHE_SCHEMA = f"request_key binary, reply {_REPLY_SCHEMA}, result string, outcome string, run_id string"

# The v2 committer publishes each task's output on task commit, so it survives a job failure.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class ResponseCache:
    """A directory-backed cache that stores each model response once.

    Successful responses are reused by any run that sends the same request. Responses without a
    result are only reused within the same run, and failed calls are always retried.
    """

    folder: str
    run_id: str

    def ask(
        self,
        df: DataFrame,
        model: Service,
        result_path: str,
        distinct_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Replace the ``request`` struct column with ``result`` and the call outcome columns.

        ``distinct_by`` adds columns to the cache key to distinguish identical requests. ``outcome``
        is 'ok', 'no_choice' if the response has no value at ``result_path``, or 'error' if the call
        failed or the request is null.

        A request too large for one row can span several, numbered from 0 in ``part_no`` and
        otherwise differing only in the request's ``pieces``. They produce one call and one row.
        """
        passthrough_cols = df.drop("request", "part_no").columns
        if "part_no" not in df.columns:
            df = df.withColumn("part_no", F.lit(None).cast("bigint"))
        key = fingerprint(F.lit(model.name), *distinct_by, F.to_json("request"))
        is_first_part = F.zeroifnull("part_no") == 0
        metrics = {"calls": F.count_if(is_first_part), "parts": F.count("part_no")}
        pending, counts = checkpoint_with_metrics(
            df.withColumn("request_key", key), **metrics
        )
        if counts["parts"]:
            pending = _with_multipart_keys(pending, passthrough_cols)

        output_cols = [
            *passthrough_cols,
            "result",
            "outcome",
            "reply.attempts",
            "reply.error",
        ]
        if not files.exists(df.sparkSession, self.folder):
            return self._call(pending, model, result_path, **counts).select(
                *output_cols
            )
        cached = self._saved_answers(pending.filter(is_first_part))
        cache_hits = cached.join(pending.filter(is_first_part), "inner").select(
            *output_cols
        )
        counts["calls"] -= cached.row_count
        if not counts["calls"]:
            return cache_hits
        new_responses = self._call(
            cached.join(pending, "anti"), model, result_path, **counts
        )
        return cache_hits.union(new_responses.select(*output_cols))

    def _saved_answers(self, requests: DataFrame) -> LookupTable:
        """Look up the best reusable response per request, without shuffling unrelated entries."""
        outcome = F.col("outcome")
        reusable = (outcome == "ok") | (
            (outcome == "no_choice") & (F.col("run_id") == self.run_id)
        )
        reader = requests.sparkSession.read.schema(_CACHE_SCHEMA)
        cached = reader.parquet(self.folder, recursiveFileLookup=True).filter(reusable)
        matched = LookupTable(requests.select("request_key"), ["request_key"]).join(
            cached, "semi"
        )
        deduplicated = first_per_group(
            matched, ["request_key"], [outcome != "ok", "reply"]
        )
        return LookupTable(deduplicated, ["request_key"])

    def _call(
        self,
        pending: DataFrame,
        model: Service,
        result_path: str,
        calls: int,
        parts: int,
    ) -> DataFrame:
        """Call the model, write the responses to the cache and read them back."""
        output_dir = f"{self.folder}/pass-{uuid.uuid4().hex}"
        response = F.col("reply.response")
        result = F.get_json_object(valid_json_or_null(response), result_path)
        outcome = F.when(F.col("result").isNotNull(), "ok").when(
            response.isNull(), "error"
        )
        needs_retry = response.isNull() & F.col("reply.error").isNull()
        template = pending.drop("request", "part_no").withColumn(
            "reply", F.lit(None).cast(_REPLY_SCHEMA)
        )
        sort_keys = F.isnotnull("part_no"), "request_key", "part_no"
        for attempt in count(1):
            for wave in _split_into_waves(pending, calls, model.policy):
                wave = wave.sortWithinPartitions(*sort_keys) if parts else wave
                replies = wave.mapInArrow(
                    partial(_call_model, model, attempt), template.schema
                )
                parsed = replies.withColumn("result", result).withColumns(
                    {
                        "outcome": outcome.otherwise("no_choice"),
                        "run_id": F.lit(self.run_id),
                    }
                )
                parsed.write.mode("append").options(**_TASK_COMMIT_OPTIONS).parquet(
                    output_dir
                )
            saved = pending.sparkSession.read.schema(parsed.schema).parquet(output_dir)
            if not parts:
                return saved
            # Tasks stream multipart requests without buffering, so a retry must resend all parts.
            to_retry = saved.filter(needs_retry & (F.col("reply.attempts") == attempt))
            retry_keys = LookupTable(to_retry.select("request_key"), ["request_key"])
            if not retry_keys.row_count:
                return saved.filter(~needs_retry)
            pending = retry_keys.join(pending, "semi")
            calls = retry_keys.row_count


def filter_successful(responses: DataFrame) -> DataFrame:
    """Return the rows whose call produced a result, dropping the outcome columns."""
    return responses.filter("outcome = 'ok'").drop(*OUTCOME_COLUMNS)


def failed(responses: DataFrame) -> DataFrame:
    """Return the rows whose call produced no result."""
    return responses.filter("outcome <> 'ok'")


def _with_multipart_keys(requests: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Assign all parts of a request the same key, derived from their content and order."""
    group_key = F.when(
        F.col("part_no").isNotNull(), fingerprint(F.to_json(F.struct(*group_cols)))
    )
    requests = requests.withColumn("_whole", group_key)
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "part_no", "request_key"))
        for seed in range(2)
    )
    keys = requests.dropna(subset="_whole").groupBy("_whole")
    keys = LookupTable(
        keys.agg(fingerprint(F.hex("_whole"), *hashes).alias("_joint")), ["_whole"]
    )
    keyed = keys.join(requests).withColumn(
        "request_key", F.coalesce("_joint", "request_key")
    )
    return keyed.drop("_whole", "_joint")


def _split_into_waves(
    pending: DataFrame, calls: int, policy: CallPolicy
) -> Iterator[DataFrame]:
    """Repartition requests based on call count, in sequential waves if concurrency is capped."""
    num_tasks = max(1, math.ceil(calls / policy.calls_per_task))
    if not policy.tasks or num_tasks <= policy.tasks:
        yield pending.repartition(policy.tasks or num_tasks, "request_key")
        return
    buckets = 2**32
    waves = math.ceil(num_tasks / policy.tasks)
    # Sort by hash bucket before materializing so each wave can skip most rows outside its range.
    bucketed = pending.select(
        F.pmod(F.xxhash64("request_key"), F.lit(buckets)).alias("_lot"), "*"
    )
    stored, _ = materialize_with_metrics(
        bucketed.sortWithinPartitions("_lot"), rows=F.count("*")
    )
    for wave in range(waves):
        in_wave = F.col("_lot").between(
            buckets * wave // waves, buckets * (wave + 1) // waves - 1
        )
        yield stored.filter(in_wave).drop("_lot").repartition(
            policy.tasks, "request_key"
        )


def _call_model(
    model: Service, attempt: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send a task's requests. Multipart requests must come last, in order, and get one attempt."""
    client, batches = ModelClient(model), iter(batches)

    def send_request(request: dict | None) -> tuple:
        return (
            client(request) if request else (None, 0, "A call that it builds on failed")
        )

    def with_replies(rows: pa.RecordBatch, replies: Iterable[tuple]) -> pa.RecordBatch:
        passthrough = rows.drop_columns(["request", "part_no"])
        return passthrough.append_column(
            "reply", pa.array(list(replies), _REPLY_ARROW_TYPE)
        )

    with ThreadPoolExecutor(model.policy.threads) as pool:
        map_fn = pool.map if model.policy.threads > 1 else map
        for batch in batches:
            unsplit = batch[: batch["part_no"].null_count]
            yield with_replies(
                unsplit, map_fn(send_request, unsplit["request"].to_pylist())
            )
            if len(unsplit) < len(batch):
                batches = chain([batch[len(unsplit) :]], batches)
                break

    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, parts in groupby(rows, key=lambda part: part["request_key"][0].as_py()):
        first_part = next(parts)
        requests = (part["request"][0].as_py() for part in chain([first_part], parts))
        chunks = chain.from_iterable(request["pieces"] for request in requests)
        fields = first_part["request"][0].as_py() | {"pieces": chunks}
        yield with_replies(first_part, [client.try_once(fields, attempt)])
