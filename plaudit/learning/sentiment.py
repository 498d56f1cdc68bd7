"""Linear models that label or score a review from its ``body``.

Unigrams and bigrams are hashed into a fixed number of features, so the models do not grow with the
data and need no vocabulary. Bigrams capture negations such as "not good".
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    size,
    zip_with,
)

from plaudit.functions.text import words
from plaudit.operators.scoring import HIGHEST_SCORE, LOWEST_SCORE, clamp_score
from plaudit.plans.shapes import with_columns_evaluated_once, repartition_by_text_size
from plaudit.plans.shared_storage import checkpointed
from plaudit.schemas import SENTIMENTS

NUM_FEATURES = 2**16


def with_features(reviews: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Replace ``body`` with the hashed ``features`` vector used for training and prediction.

    This step is expensive and training reads its input several times; see ``materialise_features``.
    """
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat_ws(" ", first, second)
    )
    tokenised = with_columns_evaluated_once(reviews, words=words("body"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    hashed = hashing_tf.transform(
        tokenised.withColumn("terms", concat("words", bigrams))
    )
    return hashed.drop("body", "words", "terms")


def materialise_features(
    reviews: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Run ``with_features`` once and checkpoint the result in partitions of bounded size."""
    return checkpointed(
        with_features(repartition_by_text_size(reviews, "body"), num_features)
    )


def train_labeller(reviews: DataFrame, path: str) -> None:
    """Fit naive Bayes in one pass to the reviews with a known ``sentiment`` and save the model."""
    labelled = reviews.filter(col("sentiment").isin(*SENTIMENTS))
    # One blank text per label smooths the priors and keeps labels with no examples in the model.
    examples = _add_blank_examples(labelled, "sentiment", list(SENTIMENTS))
    label = array_position(lit(list(SENTIMENTS)), col("sentiment")) - 1
    NaiveBayes(smoothing=0.3).fit(examples.withColumn("label", label)).save(path)


def predict_labels(reviews: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``predicted`` label and its ``confidence``."""
    predictions = NaiveBayesModel.load(path).transform(reviews)
    return predictions.select(
        *reviews.drop("features").columns,
        get(lit(list(SENTIMENTS)), col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def train_scorer(analysis: DataFrame, path: str, iterations: int = 15) -> None:
    """Fit a ridge regression to the scores that are in range and save the model."""
    in_range = analysis.filter(
        col("sentiment_score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    # A blank text at each end of the scale keeps the fit well defined if the examples do not vary.
    examples = _add_blank_examples(
        in_range, "sentiment_score", [LOWEST_SCORE, HIGHEST_SCORE]
    )
    ridge = LinearRegression(labelCol="sentiment_score", solver="l-bfgs", regParam=10.0)
    ridge.setMaxIter(iterations).fit(examples).save(path)


def predict_scores(reviews: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with the saved model's ``predicted_score``."""
    predictions = LinearRegressionModel.load(path).transform(reviews)
    score = clamp_score(floor(col("prediction") + 0.5))
    return predictions.select(
        *reviews.drop("features").columns, score.alias("predicted_score")
    )


def _add_blank_examples(examples: DataFrame, label_col: str, labels: list) -> DataFrame:
    blanks = examples.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("body"), explode(lit(labels)).alias(label_col)
    )
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    return examples.select(label_col, "features").unionByName(
        with_features(blanks, num_features)
    )
