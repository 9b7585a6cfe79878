"""Plan shape: built-in expressions only, pushed-down filters, bounded joins."""

import re

import pytest

from storelens.plans import apps, collection, exports, text


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    exports.quality_report, exports.length_kde, collection.ingest_reviews, apps.reply_rate_by_bank,
    text.top_words_per_bank, text.keyword_mentions,
])
def test_no_python_evaluation(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ingest_broadcasts_registry_and_limits_early(spark, data_dir):
    plan = executed_plan(collection.ingest_reviews(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_locale_filter_reaches_scan(spark, data_dir):
    df = collection.ingest_reviews(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), IsNotNull(country), EqualTo(lang,en), EqualTo(country,et)" in plan


def test_length_reports_prune_columns(spark, data_dir):
    plan = exports.text_length_stats(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "reply_content" not in scan and "export_file" not in scan


@pytest.mark.parametrize("query", [collection.ingest_reviews, apps.rating_by_app_version
                                   ])
def test_payloads_parsed_once(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert plan.count("from_json") == 1


def test_copied_texts_grouped_by_digest(spark, data_dir):
    plan = executed_plan(text.repeated_texts(spark, data_dir))
    first_exchange = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("__t" in line for line in first_exchange)


def test_broadcast_only_within_bound(spark):
    from storelens.operators.joins import bounded_broadcast

    small = spark.range(10)
    assert "ResolvedHint" in small.transform(bounded_broadcast)._jdf.queryExecution().analyzed().toString()
    assert bounded_broadcast(small, max_rows=5) is small


@pytest.mark.parametrize("query", [collection.collected_per_bank, collection.banks_without_reviews,
                                   exports.repeated_review_ids])
def test_review_texts_are_not_shuffled(spark, data_dir, query):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = query(spark, data_dir)._jdf.queryExecution().explainString(mode)
    # A digest of a text may cross the network, the text may not: neither as a column nor within an aggregate.
    steps = [re.sub(r"sha2\(cast\(\S+ as binary\), 256\)", "digest", step) for step in plan.split("\n\n")]
    moved = [s for s in steps if re.match(r"\(\d+\) (Exchange|\w*Aggregate)", s)]
    assert moved and not any("review_text" in s or "content]" in s.lower() or "payload#" in s for s in moved)
