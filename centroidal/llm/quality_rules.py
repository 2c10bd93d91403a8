"""Quality rules as column expressions, evaluated as a short-circuit cascade.

A document is rejected by the first rule it breaks, so the order of the rules
decides the cost, never the result.  Each rule is timed on a sample, which
also shows how many documents it rejects; rules then run by rejections per
second, the most useful first.  All rules are built-in SQL functions.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that costs and rejections are estimated on, about.
SAMPLE_ROWS = 2000
WINDOW = 5
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_window_words(found: Column) -> Column:
    """Words inside any window of five words that the text holds twice or more."""
    starts = F.when(F.size(found) >= WINDOW, F.sequence(F.lit(0), F.size(found) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        """Words under windows that start at these places."""
        upto = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(upto, F.lit(0).cast("long"), lambda total, n: total + n)

    def twice(ranked: Column) -> Column:
        """Places of windows that equal a neighbour in sorted order."""
        def value(i: Column) -> Column:
            return F.get(ranked, i)["window"]

        same = F.filter(ranked, lambda w, i: F.coalesce(w["window"] == value(i + 1), F.lit(False)) | ((i > 0) & (w["window"] == value(F.greatest(i - 1, F.lit(0))))))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_let(ranked, lambda r: _let(twice(r), covered)))

    return _let(windows, count)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and repetition counts of each whole text (null: no words).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters that markup and tables leave behind; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in
    five-word windows that occur twice or more.  Columns of those names are
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("__words", words(F.col(text))).withColumn("__lines", lines)
    return split.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("__words")),
        }
    ).drop("__words", "__lines")


def default_rules(text: str = "text") -> dict[str, Column]:
    """What marks a text as unfit for training; each expression is true for a text to reject."""
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length(whole), F.lit(1))
    return {
        "symbols": F.regexp_count(whole, F.lit(SYMBOLS)) * 100 > size,
        "capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")) * 100 > size * 30,
        "shouting": F.regexp_count(whole, F.lit(r"[!?]{2}")) * 100 > size,
        "few_letters": F.regexp_count(whole, F.lit(r"\p{L}")) * 3 < size,
        "stutter": F.regexp_count(whole, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) * 5 > F.regexp_count(whole, F.lit(r"\S+")),
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of about ``sample_rows`` rows."""
    total = docs.count()
    sample = docs.sample(min(1.0, sample_rows / max(total, 1)), seed=42).persist()
    try:
        sample.count()
        value = {}
        for name, rule in rules.items():
            begin = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            value[name] = rejected / (time.perf_counter() - begin)
        return sorted(rules, key=lambda name: (-value[name], name))
    finally:
        sample.unpersist()


def with_rejection(docs: DataFrame, rules: Mapping[str, Column], order: list[str], name: str = "rejected_by") -> DataFrame:
    """Add the first rule in ``order`` that a row breaks, or null; later rules are not evaluated."""
    return docs.withColumn(name, F.coalesce(*[F.when(rules[rule], F.lit(rule)) for rule in order], F.lit(None).cast("string")))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text statistics, ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of them in repeated
    windows (so null and empty texts fail).  ``kept``: the text passes that
    and every rule of the cascade.
    """
    rules = default_rules(text)
    order = order_rules(docs.select(text), rules)
    counted = with_text_statistics(docs, text)
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = with_rejection(counted.withColumn("base_failed", failed), {"base": F.col("base_failed"), **rules}, ["base", *order], "__rejected")
    return judged.withColumn("kept", F.col("__rejected").isNull()).drop("__rejected")
