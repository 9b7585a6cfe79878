"""URL filtering by rules and by a ratio of character language models.

Rules accept or reject hosts and paths. URLs under the rules train two
variable-order Markov models of characters, one for accepted and one for
rejected URLs; a URL without a rule is judged by how much better one model
predicts it than the other, per character.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.stored import stored

ALLOW, BLOCK = "allow", "block"
CONTEXT = 3          # most characters before the one predicted
COMMON = 20_000      # sequences of characters whose ratios are sent to every task; all others are joined
_START = " " * CONTEXT


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _sequences(text: Column, lengths: Sequence[int]) -> Column:
    """For every character of a text that starts with ``_START``, the last so many characters up to it."""
    size = F.length(text)
    places = F.when(size > CONTEXT, F.sequence(F.lit(CONTEXT + 1), size)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.flatten(F.transform(places, lambda at: F.array(*[F.substring(text, at - n + 1, F.lit(n)) for n in lengths])))


def character_ratios(urls: DataFrame, smoothing: float = 0.1, alphabet: int = 128, least: int = 5) -> DataFrame:
    """Log-ratio of accepted to rejected probability of each character after those before it: sequence, ratio.

    ``urls`` has text and accepted (boolean). The last character of a
    sequence is predicted from the 0 to ``CONTEXT`` before it. Sequences seen
    fewer than ``least`` times have no row, so shorter ones speak for them.
    """
    counts = (urls.select(F.explode(_sequences(F.col("text"), range(1, CONTEXT + 2))).alias("sequence"), "accepted")
              .groupBy("sequence").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    same_context = Window.partitionBy(F.length("sequence"), F.expr("substring(sequence, 1, length(sequence) - 1)"))

    def log_probability(column: str) -> Column:
        return F.log((F.col(column) + smoothing) / (F.sum(column).over(same_context) + smoothing * alphabet))

    return (counts.withColumn("ratio", log_probability("good") - log_probability("bad"))
            .where(F.col("good") + F.col("bad") >= least).select("sequence", "ratio"))


def mean_ratios(texts: DataFrame, ratios: DataFrame, common: int = COMMON) -> DataFrame:
    """Mean log-ratio per character of every text, each with its longest known context: row, score.

    ``texts`` has row and text. The ratio of each distinct sequence is looked
    up once. Those of the ``common`` most frequent sequences are sent to all
    tasks, so no sequence that many texts share meets in one task. Texts
    without any known character have no row.
    """
    places = texts.select("row", F.length("text").alias("size"),
                          F.explode(_sequences(F.col("text"), [CONTEXT + 1])).alias("whole"))
    endings = F.posexplode(F.array(*[F.expr(f"right(whole, {n})") for n in range(1, CONTEXT + 2)])).alias("n", "sequence")
    known = stored(places.groupBy("whole").agg(F.count("*").alias("times")).select("whole", "times", endings)
                   .join(ratios, "sequence").groupBy("whole", "times").agg(F.max_by("ratio", "n").alias("ratio")),
                   "url_sequences")
    top = known.orderBy(F.desc("times"), "whole").limit(common).select("whole", "ratio")
    found = places.join(F.broadcast(top), "whole", "left")
    rest = found.where("ratio is null").drop("ratio").join(known.select("whole", "ratio"), "whole")
    return (found.where("ratio is not null").unionByName(rest).groupBy("row")
            .agg((F.sum("ratio") / (F.first("size") - CONTEXT)).alias("score")))


def best_cut(scored: DataFrame) -> float:
    """Score from which on a URL is accepted, with the best mean of both classes' hit rates.

    It lies halfway between the lowest accepted score and the next below.

    ``scored`` has score and accepted. Scores are counted in hundredths
    between -10 and 10, so only a table of fixed size is sorted. 0 if a
    class is missing.
    """
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2)
    counts = scored.groupBy(step.alias("cut")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    above = Window.orderBy(F.desc("cut"))
    whole = Window.partitionBy()
    rates = (F.sum("good").over(above) / F.nullif(F.sum("good").over(whole), F.lit(0))
             - F.sum("bad").over(above) / F.nullif(F.sum("bad").over(whole), F.lit(0)))
    middle = (F.col("cut") + F.coalesce(F.lead("cut").over(above), F.col("cut"))) / 2
    best = counts.select(middle.alias("cut"), rates.alias("gain")).agg(F.max_by("cut", "gain")).first()[0]
    return 0.0 if best is None else float(best)


def judged_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Verdict for the URL of every page.

    ``pages`` needs page_id and url; other columns are ignored. Returns one
    row per input row: page_id, host, path, rule (the longest that fits, or
    null), verdict (the rule's, else the models') and score (accepted minus
    rejected log-likelihood per character of the whole URL in lower case). A
    fifth of the URLs under rules, chosen by a hash, calibrates the score and
    trains nothing. A null url or one without ``://`` has empty host and path
    and is judged by its text. Without URLs of both verdicts all others are
    allowed. Repeated rows get the same verdict, and no rows give none.
    """
    read = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"),
                        F.concat(F.lit(_START), F.lower(F.coalesce("url", F.lit("")))).alias("text"))
    read = stored(read.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)), "urls")
    accepted = F.col("fit.verdict") == ALLOW
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    taught = read.where("fit is not null").select("row", "text", accepted.alias("accepted"), held_out.alias("held_out"))
    scores = stored(mean_ratios(read, character_ratios(taught.where("not held_out"))), "url_scores")
    scored = read.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    cut = best_cut(scored.where(F.col("fit").isNotNull() & held_out).select("score", accepted.alias("accepted")))
    verdict = F.when(F.col("score") >= cut, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", verdict).alias("verdict"), "score")
