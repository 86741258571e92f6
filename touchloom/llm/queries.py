"""Queries that run the corpus operators over full tables, each a function of ``(spark, folder)``.

``folder`` contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
Models are trained at query time. Where a query returns a ``held_out`` column, it flags the rows
excluded from training, which can be used to evaluate the model.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm import bpe, language, likelihood, mixing, neighbours, quality, warc
from touchloom.llm.banding import TensoredBanding
from touchloom.llm.distribute import materialize
from touchloom.llm.embedding_dedup import near_duplicate_vectors
from touchloom.llm.minhash import near_duplicates
from touchloom.llm.multi_index import build_index
from touchloom.session import max_partition_bytes, scratch_folder

_MIN_TASK_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if too few input splits would leave cores idle."""
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    num_splits = max(len(df.inputFiles()), size_bytes // max_partition_bytes(spark))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def load_word_tokenizer(folder: str | None = None) -> bpe.BytePairCodec:
    """Load the tokenizer with end-of-word markers from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.BytePairCodec(
        Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata.

    Sizes and digests are computed from the payloads read back. Revisit records inherit them from
    the response they refer to.
    """
    archive_dir = scratch_folder(spark, "archive")
    warc.archive_pages(read_table(spark, folder, "pages"), archive_dir)

    def read_records(record_type: str, column: str) -> DataFrame:
        columns = ["record_type", "record_id", column]
        return warc.read_warc(
            spark, archive_dir, columns, F.col("record_type") == record_type
        )

    page_id = warc.page_id_of("record_id").alias("page_id")
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = warc.sha1_base32("payload").alias("payload_digest")
    responses = materialize(
        read_records("response", "payload").select(page_id, size, digest, "record_type")
    )
    original_id = warc.page_id_of("refers_to").alias("refers_to")
    revisits = read_records("revisit", "refers_to").select(
        page_id, "record_type", original_id
    )
    payloads = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    resolved = revisits.join(materialize(payloads.distinct()), "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using context trees trained on 4/5 of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    models = language.train_languages(docs.filter(~held_out))
    predictions = language.identify_language(docs, models)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that equalize token counts across languages."""
    docs = read_table(spark, folder, "documents")
    classifier = mixing.train_domains(
        docs.select("text", F.col("lang").alias("domain"))
    )
    mixture = mixing.fit_mixture(docs, classifier, dict.fromkeys(classifier.domains, 1))
    membership = F.map_entries("membership").cast(
        "array<struct<domain string, share double>>"
    )
    rates_df = mixing.assign_rates(docs, mixture).withColumn("membership", membership)
    return rates_df.select(
        "doc_id", "source", "n_tokens", "membership", "rate", "copies"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, TensoredBanding(threshold=0.85)).drop("n_rows")


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster at a cosine threshold of 0.9."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding.

    ``entries_visited`` is the per-query budget that achieved ``trial_recall`` against brute force.
    """
    embeddings = read_table(spark, folder, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    budget = neighbours.calibrate(index, queries, k=20)
    matches = neighbours.search(index, queries, k=20, entries=budget.entries)
    metrics = {"entries_visited": budget.entries, "trial_recall": budget.recall}
    return matches.withColumns({name: F.lit(value) for name, value in metrics.items()})


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        read_table(spark, folder, "documents"), load_word_tokenizer()
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using boosted trees trained on 2/3 of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    forest = quality.train_quality(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, forest).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under a language model trained on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = likelihood.train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return likelihood.score_likelihood(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
