"""Erase customer data from the touchpoint, feedback and model call log tables.

The library never deletes tables, so this job writes filtered copies of the four tables to a new
folder whose files never contain an erased row. The table owner must then switch to that folder and
delete the old tables.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.models import ChatModel
from touchloom.operators.answers import filter_successful
from touchloom.operators.histories import HISTORY_INPUT_COLUMNS
from touchloom.operators.lookup import LookupTable
from touchloom.plans.summaries import Summarizer
from touchloom.sources.dataset import TABLES
from touchloom.sources.tables import Table

logger = logging.getLogger(__name__)

TOUCHPOINTS = "activity_touchpoints"
FEEDBACK = "generated_text"
CHAT_CALLS = "chat_responses"
IMAGE_CALLS = "image_responses"
PII_TABLES = (TOUCHPOINTS, FEEDBACK, CHAT_CALLS, IMAGE_CALLS)


@dataclass(frozen=True)
class ErasureReport:
    """Deleted and added row counts per table, the unsummarized name count, and the new tables."""

    deleted: dict[str, int]
    added: dict[str, int]
    unsummarized: int
    tables: dict[str, DataFrame] = field(repr=False)


def erase_customers(
    requests: DataFrame, tables: Mapping[str, DataFrame], folder: str, chat: ChatModel
) -> ErasureReport:
    """Write the ``PII_TABLES`` to ``folder``, excluding the customers in ``requests``.

    ID matching ignores case, braces and spaces. Summaries are generated per name, so an erased
    customer's text may appear in the summaries of other customers with the same name. Those
    summaries are also removed, along with their image calls, and are regenerated from the
    remaining touchpoints.

    Rerunning with the same arguments resumes an interrupted run and retries failed summaries.
    Different requests need a new folder, because rows cannot be purged from files already written.
    """
    erased_ids = LookupTable(
        requests.select(_normalize_customer_id().alias("plain_id")).distinct(),
        ["plain_id"],
    )
    label = f"without{erased_ids.table.agg(F.bit_xor(F.xxhash64('plain_id'))).first()[0] or 0}"
    spark = requests.sparkSession
    output_tables = {
        name: Table(spark, f"{folder}/{name}", TABLES[name]) for name in PII_TABLES
    }
    if any(
        table.live_loads() and not table.has(label) for table in output_tables.values()
    ):
        raise FileExistsError(
            f"{folder} holds tables that other requests were applied to"
        )

    def join_erased_ids(table_name: str, how: str) -> DataFrame:
        return erased_ids.join(
            tables[table_name].withColumn("plain_id", _normalize_customer_id()), how
        )

    name_columns = {
        TOUCHPOINTS: "regarding",
        FEEDBACK: "customer",
        CHAT_CALLS: "customer",
    }
    name_dfs = (
        join_erased_ids(table_name, "semi").select(column)
        for table_name, column in name_columns.items()
    )
    affected_names = LookupTable(
        reduce(DataFrame.union, name_dfs).toDF("name").dropna().distinct(), ["name"]
    )
    same_name_call_ids = affected_names.join(
        tables[CHAT_CALLS], "semi", ["customer"]
    ).select("call_id")
    erased_call_ids = (
        join_erased_ids(CHAT_CALLS, "semi")
        .select("call_id")
        .union(same_name_call_ids)
        .distinct()
    )
    retained_dfs = {
        TOUCHPOINTS: join_erased_ids(TOUCHPOINTS, "anti"),
        FEEDBACK: affected_names.join(
            join_erased_ids(FEEDBACK, "anti"), "anti", ["customer"]
        ),
        CHAT_CALLS: affected_names.join(
            join_erased_ids(CHAT_CALLS, "anti"), "anti", ["customer"]
        ),
        IMAGE_CALLS: LookupTable(erased_call_ids, ["call_id"]).join(
            tables[IMAGE_CALLS], "anti", ["chat_call_id"]
        ),
    }
    for name, df in retained_dfs.items():
        output_tables[name].append(df, label)

    affected_touchpoints = affected_names.join(
        output_tables[TOUCHPOINTS].read().select(*HISTORY_INPUT_COLUMNS),
        "semi",
        ["regarding"],
    )
    passes = Summarizer(chat, f"{folder}/work").run(affected_touchpoints, "summaries")
    for pass_label in passes.labels:
        summaries = filter_successful(passes.table.read_load(pass_label))
        output_tables[FEEDBACK].append(
            summaries.withColumn("imageurl", F.lit(None)), pass_label
        )

    summary_count = sum(
        output_tables[FEEDBACK].counts(pass_label)["rows"]
        for pass_label in passes.labels
    )
    report = ErasureReport(
        deleted={
            name: tables[name].count() - output_tables[name].counts(label)["rows"]
            for name in retained_dfs
        },
        added=dict.fromkeys(retained_dfs, 0) | {FEEDBACK: summary_count},
        unsummarized=passes.count_failed(),
        tables={name: table.read() for name, table in output_tables.items()},
    )
    logger.info("Erasure of %d ids: %s", erased_ids.row_count, report)
    return report


def _normalize_customer_id() -> Column:
    return F.lower(F.translate("customerid", "{} ", ""))
