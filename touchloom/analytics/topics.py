"""Unsupervised topic clustering of feedback summaries."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.text import find_words
from touchloom.operators.ordered import top_n_per_group
from touchloom.session import checkpoint, checkpoint_with_metrics

_NUM_FEATURES = 2**14
_TEXTS_PER_TASK = 20_000


def find_topics(
    feedback: DataFrame,
    num_topics: int = 8,
    num_terms: int = 5,
    max_iter: int = 15,
    seed: int = 7,
) -> DataFrame:
    """Assign each distinct summary a ``topic_no`` and the ``topic_terms`` that describe the topic.

    Runs k-means on L2-normalized binary bag-of-words vectors. Texts without words are excluded.
    """
    distinct_texts, metrics = checkpoint_with_metrics(
        feedback.filter(F.col("generatedtext").rlike(r"\p{L}"))
        .groupBy("generatedtext")
        .agg(F.count("*").alias("feedback_rows")),
        texts=F.count("*"),
    )
    words = F.transform(find_words("generatedtext"), lambda word: F.lower(word))
    # The seed selects initial centroids by row position, so partitioning and sort order must
    # depend only on the texts for results to be reproducible.
    tokenized = (
        distinct_texts.repartition(
            metrics["texts"] // _TEXTS_PER_TASK + 1, "generatedtext"
        )
        .sortWithinPartitions("generatedtext")
        .withColumn("words", F.array_distinct(words))
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="marks", numFeatures=_NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="marks", outputCol="features")
    vectors = checkpoint(
        normalizer.transform(hashing_tf.transform(tokenized)).drop("marks")
    )
    if metrics["texts"] == 0:
        clustered = vectors.withColumn("topic_no", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct points than topics.
        kmeans = KMeans(
            k=num_topics,
            maxIter=max_iter,
            seed=seed,
            solver="row",
            predictionCol="topic_no",
        )
        clustered = checkpoint(kmeans.fit(vectors).transform(vectors).drop("features"))
    topic_terms = _describe_topics(clustered, metrics["texts"], num_terms)
    return clustered.join(F.broadcast(topic_terms), "topic_no").select(
        "generatedtext", "feedback_rows", "topic_no", "topic_terms"
    )


def _describe_topics(
    clustered: DataFrame, text_count: int, num_terms: int
) -> DataFrame:
    """Return the ``num_terms`` most distinctive words of each topic.

    Words are ranked by relative document frequency within the topic minus that across all texts.
    Stop words rank last, so they appear only when a topic has too few other words.
    """
    topic_sizes = clustered.groupBy("topic_no").agg(F.count("*").alias("texts"))
    words = clustered.select("topic_no", F.explode("words").alias("word"))
    topic_doc_freqs = (
        words.groupBy("topic_no", "word")
        .count()
        .join(F.broadcast(topic_sizes), "topic_no")
    )
    corpus_doc_freq = F.sum("count").over(Window.partitionBy("word"))
    scored = topic_doc_freqs.withColumn(
        "lift", F.col("count") / F.col("texts") - corpus_doc_freq / text_count
    )
    is_stop_word = F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    order_by = [is_stop_word, F.desc("lift"), "word"]
    top_terms = top_n_per_group(scored, ["topic_no"], order_by, num_terms, "place")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms.groupBy("topic_no").agg(ranked_words.alias("topic_terms"))
