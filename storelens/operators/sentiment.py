"""Review sentiment learned from star ratings, using the text alone.

A Spark ML pipeline: words (runs of letters, lower-cased), unigrams and
bigrams hashed into a fixed-width vector, IDF weighting and logistic
regression. Training and scoring are distributed; the model is a few
megabytes of coefficients whatever the review volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

POSITIVE_MIN, NEGATIVE_MAX = 4.0, 2.0
HOLDOUT_SUFFIXES = ("a", "b", "c", "d")


def label_of(rating: F.Column) -> F.Column:
    """1 for four stars or more, 0 for two or less, null in between."""
    return (F.when(rating >= POSITIVE_MIN, F.lit(1))
            .when(rating <= NEGATIVE_MAX, F.lit(0))).cast("int")


def text_classifier(num_features: int = 1 << 16, reg: float = 0.02, max_iter: int = 10) -> Pipeline:
    tokens = RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=r"\p{L}+",
                            gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    merged = SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[tokens, bigrams, merged, tf, idf, lr])


def labelled(processed: DataFrame) -> DataFrame:
    return (processed.select("review_id", "review_text", label_of(F.col("rating")).alias("label"))
            .where(F.col("label").isNotNull()))


def is_holdout(review_id: F.Column) -> F.Column:
    return F.substring(review_id, -1, 1).isin(list(HOLDOUT_SUFFIXES))


def fit(train: DataFrame) -> PipelineModel:
    return text_classifier().fit(train.select("review_text", F.col("label").cast("double").alias("label")))


def rating_from_text(processed: DataFrame) -> DataFrame:
    """Held-out reviews (id ending in a to d) scored by a model trained on the rest."""
    data = labelled(processed.where(F.col("review_id").isNotNull()))
    model = fit(data.where(~is_holdout(F.col("review_id"))))
    test = data.where(is_holdout(F.col("review_id")))
    scored = model.transform(test)
    return scored.select("review_id", "label",
                         vector_to_array(F.col("probability"))[1].alias("p_positive"))


def review_sentiment(processed: DataFrame, positive: float = 0.6, negative: float = 0.4,
                     folds: int = 2) -> DataFrame:
    """Every processed review with a sentiment score in [0, 1] and a label.

    Reviews fall into ``folds`` parts by their text, and each part is scored
    by a model trained on the others, so no score repeats the review's own
    stars. A part is neutral (0.5) if the others hold only one kind of review.
    """
    part = F.pmod(F.xxhash64("review_text"), F.lit(folds))
    scored = [_scored(processed.where(part == i), processed.where(part != i)) for i in range(folds)]
    return reduce(DataFrame.unionByName, scored).select(
        *processed.columns, "sentiment_score",
        F.when(F.col("sentiment_score") >= positive, F.lit("positive"))
        .when(F.col("sentiment_score") <= negative, F.lit("negative"))
        .otherwise(F.lit("neutral")).alias("sentiment_label"))


def _scored(reviews: DataFrame, others: DataFrame) -> DataFrame:
    train = labelled(others)
    if train.agg(F.count_distinct("label")).first()[0] < 2:
        return reviews.withColumn("sentiment_score", F.lit(0.5))
    score = vector_to_array(F.col("probability"))[1]
    return fit(train).transform(reviews).select(*reviews.columns, score.alias("sentiment_score"))
