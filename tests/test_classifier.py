"""The text-only rating classifier on held-out reviews."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storelens.operators import sentiment
from storelens.plans.exports import processed_reviews


def test_held_out_auc(spark, data_dir):
    processed = processed_reviews(spark, data_dir)
    out = sentiment.rating_from_text(processed).cache()
    expected = (processed.where(F.col("review_id").isNotNull() & sentiment.is_holdout(F.col("review_id")))
                .where((F.col("rating") >= 4) | (F.col("rating") <= 2)))
    assert out.count() == expected.count()
    assert out.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label").evaluate(
        out.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.85


def test_sentiment_labels_every_review(spark, data_dir):
    processed = processed_reviews(spark, data_dir)
    scored = sentiment.review_sentiment(processed)
    assert scored.count() == processed.count()
    assert {r[0] for r in scored.select("sentiment_label").distinct().collect()} <= {"positive", "negative", "neutral"}
