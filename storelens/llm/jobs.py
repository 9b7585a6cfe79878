"""The operators of this package over a folder of landed tables.

Each function of (spark, data_dir) reads ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url) or ``embeddings`` (vec_id, embedding) and,
where named, ``labels`` and ``benchmark``, and returns one row per document,
page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storelens.llm import (benchmark_hits, embedding_copies, exact_copies, fill_in_middle, language, masked_lm,
                           near_copies, periodic_runs, quality, secret_scan, source_mix, toxicity, url_filter)
from storelens.llm.labelled import in_fold
from storelens.sources.tables import table_path

REJECT_FROM = 0.7  # score from which on a document counts as toxic, or as good

#: Hosts and paths that are accepted or rejected whatever their spelling looks like.
URL_RULES = (
    url_filter.Rule("org", "/", url_filter.ALLOW),
    url_filter.Rule("example.org", "/es/", url_filter.BLOCK),
    url_filter.Rule("example.org", "/en/1", url_filter.BLOCK),
    url_filter.Rule("com", "/fr/", url_filter.ALLOW),
    url_filter.Rule("com", "/de/", url_filter.BLOCK),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, if not given, in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays of each."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document."""
    return masked_lm.pseudo_likelihood(_table(spark, data_dir, "documents"))


def toxicity_column(docs: DataFrame, labels: DataFrame) -> Column:
    """Toxicity of ``docs``, learned without the third of the labels held out for testing."""
    return toxicity.toxicity(docs, toxicity.train(docs, labels.where(~in_fold(F.col("doc_id"), 3, 1))))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .select("*", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = _table(spark, data_dir, "documents")
    return _scored(docs, in_fold(F.col("doc_id"), 3, 1), toxicity_column(docs, _table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out from training."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return _scored(docs, in_fold(F.col("doc_id"), 4, 2), quality.quality(docs, quality.train(docs, labels)))


def languages(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, and whether its own was held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    models = language.train(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return docs.select("doc_id", held_out.alias("held_out"), language.language(docs, models).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep the URL of every page."""
    return url_filter.judged_urls(_table(spark, data_dir, "pages"), URL_RULES)


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return source_mix.source_mix(_table(spark, data_dir, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = benchmark_hits.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(F.col("doc.doc_id").alias("doc_id"), "n_words", "n_hit",
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def secrets(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets in every document, as spans."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return docs.select("doc_id", found.alias("s")).select(
        "doc_id", "s.n_assign", "s.n_access", "s.n_hex",
        F.sha2(secret_scan.joined(F.col("s.base_spans")), 256).alias("base_sha256"),
        secret_scan.joined(F.col("s.spans")).alias("spans"))


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for filling in the middle, with a check that it can be undone."""
    moved = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def repetitions(docs: DataFrame) -> DataFrame:
    """The longest repetition in every document, and digests of all of them and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    # Of equally long runs the first counts, then the one with the shorter period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_copies.embedding_copies(_table(spark, data_dir, "embeddings"))
