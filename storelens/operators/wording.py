"""What reviews say: word frequencies, keyword mentions, scripts and copies.

Words are maximal runs of Unicode letters, lower-cased. Counting explodes
words and aggregates (bank, word) pairs with map-side combining, so the
shuffle carries at most one row per distinct word per partition and bank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.functions.text import words

DEFAULT_KEYWORDS = ("login", "otp", "transfer", "crash", "update", "slow")

# Ethiopic block and basic Latin letters, for script detection.
ETHIOPIC = "[\\x{1200}-\\x{137F}]"
LATIN = "[A-Za-z]"


def word_counts(processed: DataFrame) -> DataFrame:
    """Occurrences per (bank_code, word), every occurrence counted."""
    exploded = processed.select("bank_code", F.explode(words(F.col("review_text"))).alias("word"))
    return exploded.groupBy("bank_code", "word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words_per_bank(processed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per bank, ties by word (code-point order)."""
    w = Window.partitionBy("bank_code").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (word_counts(processed).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("bank_code", F.col("rank").cast("int").alias("rank"), "word", "occurrences"))


def approx_top_words(processed: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` frequent words per bank with occurrence counts.

    Counting (bank, word) pairs with partial aggregation already bounds the
    shuffle by vocabulary size rather than text volume, so the counts here
    are exact, which is within any stated error.
    """
    return top_words_per_bank(processed, k).select("bank_code", "word", "occurrences")


def keyword_mentions(processed: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per bank and keyword: reviews with the keyword as a word, share and mean rating."""
    kws = [k.lower() for k in keywords]
    review_words = words(F.col("review_text"))
    flags = F.array(*[F.struct(F.lit(k).alias("keyword"),
                               F.array_contains(F.col("__words"), F.lit(k)).alias("hit")) for k in kws])
    rows = processed.select("bank_code", "rating", review_words.alias("__words"))
    per = rows.select("bank_code", "rating", F.inline(flags))
    hit = F.col("hit")
    return per.groupBy("bank_code", "keyword").agg(
        F.count_if(hit).alias("reviews"),
        (F.count_if(hit) / F.count(F.lit(1))).alias("share"),
        F.avg(F.when(hit, F.col("rating"))).alias("avg_rating"),
    )


def script_mix_by_bank(processed: DataFrame) -> DataFrame:
    """Reviews per bank written in Ethiopic only, Latin only, both or neither."""
    eth = F.col("review_text").rlike(ETHIOPIC)
    lat = F.col("review_text").rlike(LATIN)
    return processed.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(eth & ~lat).alias("ethiopic_only"),
        F.count_if(lat & ~eth).alias("latin_only"),
        F.count_if(eth & lat).alias("both"),
        F.count_if(~eth & ~lat).alias("neither"),
    )


def repeated_texts(processed: DataFrame) -> DataFrame:
    """Identical cleaned texts under two or more review ids within a bank.

    Texts are grouped by their SHA-256 digest first, so the shuffle carries
    32 bytes per review instead of the text; only the texts of repeated
    groups are looked up again. Null bank codes form their own group.
    """
    digest = F.sha2(F.col("review_text"), 256)
    groups = (processed.select("bank_code", "review_id", digest.alias("__t"))
              .groupBy("bank_code", "__t")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("review_id").alias("distinct_ids"))
              .where(F.col("distinct_ids") >= 2))
    # Copies of a common text are dropped by every task before they are shuffled.
    found = (processed.select(F.col("bank_code").alias("__b"), "review_text", digest.alias("__d"))
             .dropDuplicates(["__b", "__d"]))
    back = (groups["bank_code"].eqNullSafe(found["__b"])) & (groups["__t"] == found["__d"])
    return groups.join(found, back).select("bank_code", "review_text", "rows", "distinct_ids")


def telling_phrases(processed: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words and word pairs that mark low (up to 2) or high (from 4) ratings, per bank.

    The score is the log-likelihood ratio between the shares of low and of
    high reviews with the phrase; 10.83 is reached by chance once in 1,000
    phrases. A phrase counts once in a review.
    """
    low, high = F.count_if("low"), F.count_if(~F.col("low"))
    rated = (processed.where("rating <= 2 or rating >= 4")
             .select("bank_code", (F.col("rating") <= 2).alias("low"), words(F.col("review_text")).alias("words")))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.filter(F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda p: p.isNotNull())
    counts = (rated.select("bank_code", "low", F.explode(F.array_distinct(F.concat("words", pairs))).alias("phrase"))
              .groupBy("bank_code", "phrase").agg(low.alias("low_reviews"), high.alias("high_reviews")))
    banks = rated.groupBy(F.col("bank_code").alias("bank")).agg(low.alias("all_low"), high.alias("all_high"))
    a, b, all_low, all_high = (F.col(c).cast("double") for c in ("low_reviews", "high_reviews", "all_low", "all_high"))

    def term(found: Column, of: Column, total: Column) -> Column:
        """``found`` of a group of ``of`` reviews, against its part of ``total`` found in both groups."""
        return F.when(found > 0, found * F.ln(found * (all_low + all_high) / (of * total))).otherwise(0.0)

    rest = all_low + all_high - a - b
    score = 2 * (term(a, all_low, a + b) + term(b, all_high, a + b)
                 + term(all_low - a, all_low, rest) + term(all_high - b, all_high, rest))
    return (counts.join(banks, F.col("bank_code").eqNullSafe(F.col("bank")))
            .withColumn("score", score).where(F.col("score") >= min_score)
            .select("bank_code", "phrase", F.when(a * all_high > b * all_low, "low").otherwise("high").alias("typical_of"),
                    "low_reviews", "high_reviews", "score"))
