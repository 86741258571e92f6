"""Contact reason classifier trained on activities that agents categorized."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.text import find_words
from touchloom.operators.activities import ACTIVITY_KEY, get_latest_versions
from touchloom.session import checkpoint_with_metrics, materialize_with_metrics

logger = logging.getLogger(__name__)

# Categorized activities whose id ends in one of these are held out to measure accuracy.
TEST_ID_SUFFIXES = ("0", "1", "2")

_NUM_FEATURES = 2**16

# Matches HTML style and script blocks, tags and comments (including multiline), and entities.
_MARKUP_PATTERN = (
    r"(?i)<(?:style|script)\b[^<>]*+>[^<]*+|<[/!]?[a-z-][^<>]*+>|&#?[a-z0-9]++;"
)


def with_words(activities: DataFrame) -> DataFrame:
    """Add ``words``: distinct lowercase tokens of the subject and description, without markup."""
    text = F.regexp_replace(
        F.concat_ws(" ", "subject", "description"), _MARKUP_PATTERN, " "
    )
    return activities.withColumn("words", F.array_distinct(find_words(F.lower(text))))


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a complement naive Bayes model that predicts ``category`` from ``words``.

    The complement variant handles class imbalance. Fitting only sums counts in a single pass, so
    it is deterministic.
    """
    stages = [
        StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(
            modelType="complement", smoothing=0.1, rawPredictionCol="", predictionCol=""
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to a DataFrame with a ``words`` column."""
    categories = F.lit(list(model.stages[0].labelsArray[0]))
    scored = PipelineModel(model.stages[1:]).transform(df)
    confidence = F.array_max("chances")
    prediction = F.element_at(
        categories, F.array_position("chances", confidence).cast("int")
    )
    return scored.withColumn("chances", vector_to_array("probability")).select(
        *df.columns,
        prediction.alias("predicted_category"),
        confidence.alias("confidence")
    )


def classify_with_saved_model(activities: DataFrame, model_folder: str) -> DataFrame:
    """Predict each activity's contact reason using a model saved by :func:`classify`."""
    tokenized = with_words(get_latest_versions(activities)).select(
        *ACTIVITY_KEY, "words"
    )
    return predict(PipelineModel.load(model_folder), tokenized).drop("words")


def classify(
    activities: DataFrame, model_folder: str
) -> tuple[DataFrame, float | None]:
    """Train on categorized activities, save the model, and predict each activity's contact reason.

    Also returns the accuracy on the held-out rows, if there are any. Without training rows no
    model is saved and the predictions are null.
    """
    data_role = (
        F.when((F.col("channel") == "email") | F.col("category").isNull(), "unlabelled")
        .when(F.substring("activityid", -1, 1).isin(*TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    is_train = F.col("data_role") == "train"
    is_test = F.col("data_role") == "test"
    tokenized = with_words(get_latest_versions(activities))
    dataset, split_counts = materialize_with_metrics(
        tokenized.select(
            *ACTIVITY_KEY, data_role.alias("data_role"), "category", "words"
        ),
        train=F.count_if(is_train),
    )
    if split_counts["train"] == 0:
        null_predictions = {
            "predicted_category": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return dataset.drop("category", "words").withColumns(null_predictions), None

    model = train(dataset.filter(is_train))
    model.save(model_folder)
    predictions, metrics = checkpoint_with_metrics(
        predict(model, dataset).drop("words"),
        tested=F.count_if(is_test),
        right=F.count_if(is_test & (F.col("category") == F.col("predicted_category"))),
    )
    accuracy = metrics["right"] / metrics["tested"] if metrics["tested"] else None
    logger.info(
        "Contact reasons: accuracy %s on %d held-out rows", accuracy, metrics["tested"]
    )
    return predictions.drop("category"), accuracy
