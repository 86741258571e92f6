"""Audits for data loss, feedback quality and lookup misses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.prompts import SUMMARY_WORDS
from touchloom.functions.text import canonical_id, count_tokens, null_to_empty
from touchloom.operators.activities import get_latest_versions, linked
from touchloom.operators.events import filter_accepted, decode, get_valid_events
from touchloom.operators.feedback import once_per_request, served
from touchloom.operators.ordered import top_n_per_group


def reconcile(
    activities: DataFrame, touchpoints: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare current activity counts with landed plus pending touchpoints per customer id.

    A 'short' verdict suggests silent data loss; 'over' suggests republished events.
    """
    sources = {
        "activities": linked(get_latest_versions(activities)),
        "landed": touchpoints,
        "pending": get_valid_events(events),
    }
    surplus = F.col("surplus")
    return (
        _ids_by_source(sources)
        .groupBy("customerid")
        .agg(
            *(
                F.count_if(F.col("source") == i).alias(name)
                for i, name in enumerate(sources)
            )
        )
        .withColumn("surplus", F.col("landed") + F.col("pending") - F.col("activities"))
        .withColumn(
            "verdict",
            F.when(surplus < 0, "short").when(surplus == 0, "even").otherwise("over"),
        )
    )


def diagnose_lookup_misses(
    requests: DataFrame,
    feedback: DataFrame,
    feedback_events: DataFrame,
    touchpoints: DataFrame,
) -> DataFrame:
    """Return the requested ids that have no feedback, each with the first applicable miss reason.

    After normalizing case, braces and spaces, the id may match stored feedback ('id_form'),
    pending feedback ('not_landed') or only touchpoints ('no_feedback'). Otherwise the reason is
    'unknown'.
    """
    sources_by_reason = {
        "id_form": feedback,
        "not_landed": filter_accepted(decode(feedback_events)),
        "no_feedback": touchpoints,
    }
    known_ids = (
        _ids_by_source(sources_by_reason)
        .groupBy(F.col("customerid").alias("cleaned"))
        .agg(
            F.get(F.lit(list(sources_by_reason)), F.min("source")).alias("miss_reason")
        )
    )
    return (
        once_per_request(requests)
        .groupBy("customerid")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .join(feedback.select("customerid").distinct(), "customerid", "anti")
        .withColumn("cleaned", canonical_id(F.translate("customerid", " ", "")))
        .join(known_ids, "cleaned", "left")
        .drop("cleaned")
        .fillna({"miss_reason": "unknown"})
    )


def _ids_by_source(sources: dict[str, DataFrame]) -> DataFrame:
    """Union the customer ids of all sources, tagging each row with the index of its source."""
    indexed_sources = enumerate(sources.values())
    id_dfs = (
        df.select("customerid", F.lit(i).alias("source")) for i, df in indexed_sources
    )
    return reduce(DataFrame.unionByName, id_dfs)


def check_feedback_rules(
    feedback: DataFrame, max_words: int = SUMMARY_WORDS
) -> DataFrame:
    """Return one row counting feedback that is incomplete, too long, duplicated or never served."""

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    row_count = count_rows_where(F.lit(True))
    customer_count = F.count_distinct("customerid")
    return (
        feedback.groupBy("customer", "customerid", "generatedtext", "imageurl")
        .count()
        .withColumn("words", count_tokens("generatedtext"))
        .agg(
            row_count.alias("feedback_rows"),
            customer_count.alias("customers"),
            count_rows_where(F.col("customerid").isNull()).alias("no_id"),
            count_rows_where(null_to_empty("customer") == "").alias("no_name"),
            count_rows_where(null_to_empty("imageurl") == "").alias("no_image"),
            count_rows_where(F.col("words") == 0).alias("no_text"),
            count_rows_where(F.col("words") > max_words).alias("over_limit"),
            (row_count - F.count("*")).alias("exact_copies"),
            (row_count - customer_count).alias("never_served"),
        )
    )


def sample_for_review(
    feedback: DataFrame, per_stratum: int, salt: str, max_words: int = SUMMARY_WORDS
) -> DataFrame:
    """Return a stratified sample of served summaries for manual review.

    Takes up to ``per_stratum`` rows from each of the 'empty', 'normal' and 'too_long' strata.
    Customers are ranked by a hash of ``salt`` and their id, so the same salt gives the same sample.
    """
    word_count = count_tokens("generatedtext")
    stratum = (
        F.when(word_count == 0, "empty")
        .when(word_count > max_words, "too_long")
        .otherwise("normal")
    )
    candidates = served(feedback).withColumn("stratum", stratum)
    hash_order = [F.md5(F.concat(F.lit(salt), "customerid")), "customerid"]
    sampled = top_n_per_group(candidates, ["stratum"], hash_order, per_stratum, "place")
    stratum_sizes = candidates.groupBy("stratum").agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(F.broadcast(stratum_sizes), "stratum").select(
        "customerid", "stratum", "stratum_size", "generatedtext", "imageurl"
    )
