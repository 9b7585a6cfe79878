"""Small document tables made up for the tests."""

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType())])


def documents(spark, texts, langs=None, sources=None, first_id=1):
    """One document per text; ids count up from ``first_id``."""
    langs, sources = langs or ["en"] * len(texts), sources or ["s"] * len(texts)
    rows = [(first_id + i, t, lang, source, None if t is None else len(t))
            for i, (t, lang, source) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, DOCS)


def clashing(docs):
    """``docs`` with extra columns named like those that operators add."""
    for name in ("score", "kept", "size", "copies", "digest", "salt", "hot", "count", "fingerprint", "node",
                 "component", "spans", "items", "n_hit", "target", "name", "label", "place"):
        docs = docs.selectExpr("*", f"'extra' as `{name}`")
    return docs
