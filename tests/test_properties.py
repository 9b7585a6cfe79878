"""Properties of the text rules and of the aggregates."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from storelens.functions.text import normalize_whitespace
from storelens.operators import cleaning, distributions, quality
from storelens.plans.exports import raw_exports

# The 29 code points Python's str.split() treats as whitespace.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
# Non-space characters, including a zero-width space (not whitespace), emoji and Ethiopic.
OTHERS = ["a", "b", "\u200b", "\u00e9", "\U0001F600", "\u1230", ",", '"']
TEXT = st.text(alphabet=st.sampled_from(list(WHITESPACE) + OTHERS), max_size=30)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_whitespace_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = normalize_whitespace(F.col("t"))
    out = df.select(once.alias("a"), normalize_whitespace(once).alias("b")).collect()
    for text, row in zip(texts, out):
        assert row["a"] == " ".join(text.split())
        assert row["b"] == row["a"]


def test_funnel_sums_to_input(spark, data_dir):
    f = quality.cleaning_funnel(raw_exports(spark, data_dir)).first()
    assert (f["rows_removed_missing"] + f["empty_reviews_removed"] + f["invalid_ratings_removed"]
            + f["final_count"]) == f["original_count"]


def test_bins_sum_to_bank_sizes(spark, data_dir):
    processed = cleaning.preprocess(raw_exports(spark, data_dir))
    hist = distributions.length_histogram(processed).groupBy("bank_code").agg(F.sum("reviews").alias("n"))
    sizes = processed.where(F.col("bank_code").isNotNull()).groupBy("bank_code").count()
    assert sorted(hist.collect()) == sorted(sizes.withColumnRenamed("count", "n").collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = raw_exports(spark, data_dir)
    one = quality.quality_report(raw.repartition(1)).collect()
    many = quality.quality_report(raw.repartition(7)).collect()
    assert one == many
