"""Themes of reviews, learned from their words alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from storelens.session import new_work_dir

VOCABULARY = 10_000


def review_themes(processed: DataFrame, themes: int = 8, terms: int = 8, seed: int = 5) -> DataFrame:
    """What each bank's users write about, and how they rate it.

    Latent Dirichlet allocation finds ``themes`` groups of words that occur
    together; a review belongs to its strongest theme. One row per bank code
    and theme: bank_code, theme, terms (its leading words), reviews, share (of
    the bank's reviews) and avg_rating. Reviews without a known word have
    theme null. No reviews, or none with words, give no themes.

    Training reads the reviews many times, so their words are counted once
    and stored. The ``VOCABULARY`` commonest words are known.
    """
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="words", pattern=r"\p{L}+", gaps=False),
        StopWordsRemover(inputCol="words", outputCol="content"),
    ]).fit(processed).transform(processed.select("bank_code", "rating", "review_text"))
    known = F.size("content") > 0
    theme, leading = F.lit(None).cast("int"), None
    if not words.where(known).isEmpty():
        counter = CountVectorizer(inputCol="content", outputCol="counts", vocabSize=VOCABULARY).fit(words)
        path = new_work_dir(processed.sparkSession, "review_words")
        counter.transform(words).select("bank_code", "rating", "content", "counts").write.parquet(path)
        words = processed.sparkSession.read.parquet(path)
        model = LDA(k=themes, seed=seed, featuresCol="counts", maxIter=30, subsamplingRate=0.2).fit(words.where(known))
        words = model.transform(words).withColumn("weights", vector_to_array("topicDistribution"))
        strongest = (F.array_position("weights", F.array_max("weights")) - 1).cast("int")
        theme = F.when(F.array_max("weights") > 0, strongest)
        leading = {row["topic"]: [counter.vocabulary[i] for i in row["termIndices"]]
                   for row in model.describeTopics(terms).collect()}
    counts = words.groupBy("bank_code", theme.alias("theme")).agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    of_bank = counts.groupBy("bank_code").agg(F.sum("reviews").alias("all")).withColumnRenamed("bank_code", "code")
    names = F.lit(None).cast("array<string>")
    for number, found in (leading or {}).items():
        names = F.when(F.col("theme") == number, F.array(*map(F.lit, found))).otherwise(names)
    return (counts.join(of_bank, F.col("bank_code").eqNullSafe(F.col("code")))
            .select("bank_code", "theme", names.alias("terms"), "reviews",
                    (F.col("reviews") / F.col("all")).alias("share"), "avg_rating"))
