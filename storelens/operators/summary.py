"""The quality report as lines of text, for people to read in a mail or a log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storelens.functions.text import text_or_empty
from storelens.functions.values import rounded_percent
from storelens.operators import cleaning, quality, reports


def _share(part: Column, whole: Column, places: int) -> Column:
    """A rounded percentage as text; empty when there is nothing to divide by."""
    return text_or_empty(F.concat(rounded_percent(part, whole, places).cast(f"decimal(9,{places})"), F.lit("%")))


def _lines(df: DataFrame, section: int, position: Column, text: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), position.alias("position"), text.alias("line"))


def summary_lines(raw: DataFrame, bank_code: str | None = None) -> DataFrame:
    """What cleaning ``raw`` review records removes and what the rest look like, as (section, position, line).

    Sections: 1 records removed and kept, with percentages of all records;
    2 the grade, dates and lengths; 3 ratings, highest first; 4 banks, largest
    first. ``bank_code`` limits the report to the records of one bank, by the
    code as written. Unknown values are left blank.
    """
    if bank_code is not None:
        raw = reports.filter_bank(raw, bank_code)
    processed = cleaning.preprocess(raw)
    steps = {"Records read": "original_count", "Missing text, rating or bank": "rows_removed_missing",
             "Empty text": "empty_reviews_removed", "Invalid rating": "invalid_ratings_removed", "Kept": "final_count"}
    facts = {"Quality": [F.col("quality_grade")], "First and last review": [F.col("date_min"), F.col("date_max")],
             "Characters, average and median": [F.bround("length_mean").cast("long"),
                                                F.bround("length_median").cast("long")]}
    counted = [F.concat(F.lit(f"{label}: "), F.col(name), F.lit(" "), _share(F.col(name), F.col("original_count"), 2))
               for label, name in steps.items()]
    told = [F.concat(F.lit(f"{label}: "), F.concat_ws(", ", *[text_or_empty(v) for v in values]))
            for label, values in facts.items()]
    report = quality.quality_report(raw)
    report = report.select(F.posexplode(F.array(*counted, *told)).alias("at", "line"))
    first = F.col("at") < len(counted)
    head = report.select(F.when(first, 1).otherwise(2).alias("section"),
                         (F.when(first, F.col("at")).otherwise(F.col("at") - len(counted)) + 1).alias("position"), "line")
    ratings = _lines(reports.rating_distribution(processed), 3, F.col("position"),
                     F.concat("stars", F.lit(" "), "reviews", F.lit(" "), _share(F.col("pct"), F.lit(100), 1)))
    banks = _lines(reports.reviews_per_bank(processed), 4, F.col("position"),
                   F.concat("bank_name", F.lit(" "), "reviews"))
    return head.unionByName(ratings).unionByName(banks)
