"""From raw documents to the token ids of a clean, deduplicated and balanced training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All but the last return rows of ``docs`` unchanged,
including any extra columns. Every stage processes texts without truncation and returns an empty
result for empty input. Duplicate rows are kept or dropped together, except that deduplication
keeps one of them.

To run as a resumable job that saves each stage's output:

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchloom.llm import bpe, language, minhash, mixing, quality
from touchloom.llm.distribute import materialize, store
from touchloom.llm.queries import read_table, load_word_tokenizer
from touchloom.session import build_session
from touchloom.sources import files

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Null text is scored as empty text. Documents that score exactly 0.5 are kept.
    """
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_nest_input_row(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Each language's threshold is derived from the code lengths of its held-out texts. Texts that
    are null or contain no letters are dropped. A null ``lang`` only excludes the row from training.
    """
    return language.filter_recognized_languages(docs, MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the smallest id.

    Rows with a null id, null text or no words are never treated as duplicates and are kept.
    """
    return minhash.drop_near_duplicates(docs)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample so each language's token count is proportional to the square root of its share.

    Sampling rates are capped at 1 to avoid reintroducing duplicates. Language is inferred from the
    text; null or empty text is assigned the corpus-wide language distribution.
    """
    classifier = mixing.train_domains(
        docs.select("text", F.col("lang").alias("domain"))
    )
    return mixing.sample_mixture(
        docs, mixing.fit_mixture(docs, classifier, max_rate=1.0)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ``ids`` and token count ``n_tokens``.

    Null or empty text yields no tokens. Existing columns with these two names are overwritten.
    """
    encoded = bpe.encode(docs, load_word_tokenizer()).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", balance_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_and_save(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like :func:`run`, but save each result to ``output/NAME`` and return row counts by stage.

    A stage's directory appears only once it is complete, and completed stages are skipped. An
    interrupted job therefore resumes where it stopped, and new input needs a different ``output``.
    """
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        stage_dir = f"{output.rstrip('/')}/{name}"
        if not files.exists(spark, stage_dir):
            store(stage(spark, docs, sf_dir), stage_dir)
        docs, row_counts[name] = (
            spark.read.parquet(stage_dir),
            files.read_counts(spark, stage_dir)["rows"],
        )
    return row_counts


def main(argv: list[str] | None = None) -> None:
    """Run any pending stages and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args(argv)
    print(json.dumps(run_and_save(build_session(), args.tables, args.output)))


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so output columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
