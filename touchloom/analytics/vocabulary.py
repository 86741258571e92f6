"""Text analytics: TF-IDF key terms, summary grounding and residual markup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.text import find_words, fingerprint
from touchloom.operators.lookup import LookupTable
from touchloom.operators.ordered import top_n_per_group
from touchloom.session import checkpoint, checkpoint_with_metrics, shuffle_partitions

MIN_WORD_LENGTH = 4

# Skewed customers are salted so that each bucket holds at most 1/N of an average task's text.
_SHARES_PER_TASK = 4

# Markup that survives tag removal. No pattern can backtrack, so long texts take linear time.
RESIDUE_PATTERNS = {
    "entity": r"&#?[A-Za-z0-9]++;",
    "tag": r"<[^<>]*+>",
    "style": r"\{[^{}:]*+:[^{}]*+\}",
}


def key_terms(touchpoints: DataFrame, count: int = 5) -> DataFrame:
    """Return the top TF-IDF terms per customer id, treating each full history as one document."""
    sizes, metrics = checkpoint_with_metrics(
        touchpoints.groupBy("customerid").agg(
            F.sum(F.octet_length("description")).alias("bytes")
        ),
        customers=F.count("customerid"),
        bytes=F.zeroifnull(F.sum("bytes")),
    )
    tf = _term_frequencies(touchpoints, sizes, metrics["bytes"])
    num_docs = metrics["customers"]
    idf = tf.groupBy("term").agg(F.ln(F.lit(num_docs) / F.count("*")).alias("rarity"))
    scored = LookupTable(idf, ["term"]).join(tf, "inner")
    scored = scored.withColumn("score", F.col("occurrences") * F.col("rarity"))
    # Round to six decimals so that floating-point noise does not break ties.
    rank_order = [F.round("score", 6).desc(), "term"]
    top_terms = top_n_per_group(scored, ["customerid"], rank_order, count, "term_rank")
    return top_terms.select("customerid", "term_rank", "term", "occurrences", "score")


def _term_frequencies(
    touchpoints: DataFrame, sizes: DataFrame, total_bytes: int
) -> DataFrame:
    """Count term occurrences per customer id. ``sizes`` holds each id's text size in ``bytes``.

    Text is much cheaper to shuffle than one row per word, so it is repartitioned by customer
    before exploding. Terms are then counted, and later ranked, within each partition. Only skewed
    customers are salted across several buckets, whose partial counts are then summed.
    """
    # Each task holds both the partial and the final counts, so it gets half the usual load.
    num_tasks = 2 * shuffle_partitions(touchpoints.sparkSession)
    num_buckets = F.ceil(
        F.try_divide("bytes", F.lit(total_bytes)) * num_tasks * _SHARES_PER_TASK
    )
    skewed_keys = sizes.select("customerid", num_buckets.alias("shares")).filter(
        "shares > 1"
    )
    texts = touchpoints.select("customerid", "description").filter("description <> ''")
    # Hashing the text distributes rows from one file; the partition id distributes duplicate texts.
    salt = F.pmod(F.hash("description", F.spark_partition_id()), "shares")
    words = F.concat_ws(" ", find_words("description", MIN_WORD_LENGTH))
    counts = checkpoint(
        LookupTable(skewed_keys, ["customerid"])
        .join(texts)
        .select("customerid", salt.alias("share"), words.alias("words"))
        .repartition(num_tasks, "customerid", "share")
        .select("customerid", "share", F.explode(F.split("words", " ")).alias("word"))
        .filter("word <> ''")
        .groupBy("customerid", "share", F.lower("word").alias("term"))
        .agg(F.count("*").alias("occurrences"))
    )
    salted_groups = counts.filter("share IS NOT NULL").groupBy("customerid", "term")
    merged_counts = checkpoint(
        salted_groups.agg(F.sum("occurrences").alias("occurrences"))
    )
    return counts.filter("share IS NULL").drop("share").unionByName(merged_counts)


def summary_grounding(feedback: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Compute the fraction of each summary's words found in descriptions for that customer name.

    A low score suggests a hallucinated summary. Words in the customer name are excluded because
    they are not evidence of grounding.
    """

    def distinct_words(column: str) -> Column:
        words = find_words(column, MIN_WORD_LENGTH, digits=True)
        return F.array_distinct(F.transform(words, lambda word: F.lower(word)))

    summaries = checkpoint(
        feedback.select("customer", "generatedtext")
        .dropna()
        .distinct()
        .withColumn("summary_key", fingerprint("customer", "generatedtext"))
        .withColumn(
            "words",
            F.array_except(distinct_words("generatedtext"), distinct_words("customer")),
        )
    )
    summary_words = summaries.select(
        "summary_key", "customer", F.explode("words").alias("word")
    )
    source_words = (
        touchpoints.filter("regarding IS NOT NULL")
        .select(
            "regarding",
            F.explode(find_words("description", MIN_WORD_LENGTH, digits=True)),
        )
        .select(F.col("regarding").alias("customer"), F.lower("col").alias("word"))
    )
    # The summary vocabulary is much smaller than the source's, so filter on it before the shuffle.
    summary_vocabulary = LookupTable(summary_words.select("word").distinct(), ["word"])
    if summary_vocabulary.is_broadcast:
        source_words = summary_vocabulary.join(source_words, "semi")
    join_keys = ["customer", "word"]
    candidates = summary_words.select(*join_keys).distinct()
    matches = LookupTable(
        source_words.distinct().join(candidates, join_keys, "semi"), join_keys
    )
    grounded_counts = matches.join(summary_words, "semi").groupBy("summary_key").count()
    return (
        summaries.join(grounded_counts, "summary_key", "left")
        .select(
            "customer",
            "generatedtext",
            F.size("words").alias("summary_words"),
            F.zeroifnull("count").cast("int").alias("backed_words"),
        )
        .withColumn("grounding", F.try_divide("backed_words", "summary_words"))
    )


def markup_residue(touchpoints: DataFrame) -> DataFrame:
    """Count affected touchpoints, matches and matched characters by customer id and markup kind."""
    matches_by_kind = (
        F.struct(
            F.lit(kind).alias("residue_kind"),
            F.regexp_extract_all("description", F.lit(pattern), 0).alias("found"),
        )
        for kind, pattern in RESIDUE_PATTERNS.items()
    )
    return (
        touchpoints.select("customerid", F.inline(F.array(*matches_by_kind)))
        .filter(F.size("found") > 0)
        .groupBy("customerid", "residue_kind")
        .agg(
            F.count("*").alias("touchpoints"),
            F.sum(F.size("found")).alias("finds"),
            F.sum(F.length(F.concat_ws("", "found"))).alias("residue_chars"),
        )
    )
