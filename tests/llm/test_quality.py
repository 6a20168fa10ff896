"""Tests that quality metrics match their definitions and that calibrated cutoffs meet the risk budget on held-out documents."""

import random
from collections import Counter
from fractions import Fraction
from math import comb

from pyspark.sql.functions import avg, col, lit

from clickmill.llm.quality import (
    RiskBudget,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    max_allowed_rejections,
)
from clickmill.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_row_counts,
    words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(doc_words) < 10 or 100 * n_repeat_words > 20 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


def test_metrics_and_base_rules_on_edge_case_rows(spark, capsys):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9),
        generate_text(1, 10),
        "a a a a a",
        "a a a a a a",
        "x\n \nx\nx \n\n \nx\n#*$%&|<>!",
    ]
    texts += [
        f"a b c d e {generate_text(2, num_words)} a b c d e" for num_words in (39, 40)
    ]
    texts += ["".join(rng.choices(["a ", "b ", "c\n"], k=80)) for _ in range(20)]
    texts += [f"{generate_text(3, 100_000)} {generate_text(3, 500)}"]
    rows = [
        *enumerate(texts),
        (None, generate_text(4, 20)),
        *[(1, generate_text(5, 20))] * 2,
    ]
    docs = documents(spark, rows)
    cutoffs_df = calibrate_cutoffs(
        docs,
        create_labels_df(spark, [(None, 1), (1, None), (9, 1), (9, 0), (9, 1), (2, 7)]),
    )
    evaluated_df = evaluate_quality(docs, cutoffs_df)
    filtered_df = drop_low_quality(docs, cutoffs_df)
    assert collect_row_counts(evaluated_df, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in rows
    )
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if not expected_base_metrics(row[1])[-1]
    )
    assert filtered_df.columns == docs.columns
    assert_extra_columns_preserved(filtered_df, docs)
    assert_native_plan(evaluated_df, capsys)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials: int) -> int:
        rate, cdf = Fraction(1, 10), Fraction(0)
        for k in range(trials + 1):
            cdf += comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            if cdf > Fraction(1, 100):
                return k - 1

    sample_sizes = [0, 1, 43, 44, 500, 8000]
    bounds = (
        spark.range(1)
        .select(
            *[max_allowed_rejections(lit(size), 0.1, 0.01) for size in sample_sizes]
        )
        .first()
    )
    assert list(bounds) == [compute_exact_bound(size) for size in sample_sizes]


def test_cutoffs_reject_low_quality_within_budget_and_skip_small_strata(spark):
    rng = random.Random(0)

    def generate_document(doc_id: int) -> tuple:
        """Generate a row. Even ids are low quality and tend to have more symbols, but the distributions overlap."""
        n_symbols = rng.expovariate(1 / 10) if doc_id % 2 else rng.uniform(20, 200)
        lang = "rare" if doc_id < 60 else (None, "en")[doc_id % 4 < 2]
        return doc_id, generate_text(doc_id, 30) + "#" * int(n_symbols), lang

    docs = documents(spark, [generate_document(doc_id) for doc_id in range(8000)])
    labels_df = create_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(4000)]
    )
    cutoffs_df = calibrate_cutoffs(docs, labels_df, RiskBudget(false_rejection=0.1))
    assert {row.stratum for row in cutoffs_df.filter("rule = 'symbols'").collect()} == {
        None,
        "en",
    }

    evaluated_df = evaluate_quality(docs, cutoffs_df)
    assert evaluated_df.filter("lang = 'rare' AND NOT kept").isEmpty()
    holdout_groups = evaluated_df.filter("doc_id >= 4000").groupBy(
        "lang", col("doc_id") % 2
    )
    for _, is_good, rejection_rate in holdout_groups.agg(
        avg((~col("kept")).cast("int"))
    ).collect():
        assert 0 < rejection_rate <= 0.1 if is_good else rejection_rate > 0.7


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    rows = [
        (doc_id, generate_text(1, 30) + "#" * 200 * (doc_id % 2), "en")
        for doc_id in range(4000)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(4000)]
    )
    assert calibrate_cutoffs(documents(spark, rows), labels_df).isEmpty()


def test_empty_input(spark):
    docs = documents(spark, [])
    assert evaluate_quality(
        docs, calibrate_cutoffs(docs, create_labels_df(spark, []))
    ).isEmpty()
