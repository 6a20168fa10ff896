"""Tests that source targets match iterative redistribution and that samples are within one document of each target."""

import random
from collections import Counter

import pytest

from clickmill.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_extra_columns_preserved,
    documents,
    collect_row_counts,
    words,
)

DEFAULT_MIX = MixConfig((5, 2, 1), total=1.5, max_epochs=2)


def expected_source_targets(source_sizes: dict, config: MixConfig) -> dict:
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {
        name: config.weights[i % len(config.weights)]
        for i, name in enumerate(source_names)
    }
    capped_targets = {}
    while True:
        remaining_budget = config.total * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: config.max_epochs * source_sizes[name]
            for name in targets
            if targets[name] > config.max_epochs * source_sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(plan_rows, config: MixConfig) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = expected_source_targets(source_sizes, config)
    assert all(
        row.source_size == source_sizes[row.source]
        and 0 <= row.copies <= config.max_epochs
        for row in plan_rows
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        targets, rel=1e-12
    )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in plan_rows if row.source == source
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 12 + [
        "Z",
        "a",
        "a",
        "a",
        "b",
        "b",
        "\uff5e",
        "\U0001f600",
        "\U0001f600",
        "",
        None,
        None,
    ]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 5), None, rng.choice(sources))
        for doc_id in range(10, 1500)
    ]
    edge_case_rows = [
        (doc_id, text, None, "hot") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        *[rows[0]] * 30,
        (None, "no id", None, "a"),
        (9, None, None, "wordless"),
    ]


def test_plan_meets_targets_regardless_of_partitioning(
    spark, cramped_spark, rows, capsys
):
    plan_df = plan_mix(documents(spark, rows), DEFAULT_MIX)
    assert collect_row_counts(plan_df, "doc_id", "size") == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert_meets_targets(plan_df.collect(), DEFAULT_MIX)
    assert collect_row_counts(plan_df, "*") == collect_row_counts(
        plan_mix(documents(cramped_spark, rows[::-1], 7), DEFAULT_MIX), "*"
    )
    assert_native_plan(plan_df, capsys)

    docs = documents(spark, rows)
    mixed_df = mix_sources(docs, DEFAULT_MIX)
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert mixed_df.columns == docs.columns
    assert_extra_columns_preserved(mixed_df, docs)


def test_named_weights_with_unreachable_total_are_capped_at_max_epochs(spark):
    rows = [
        (1, "w " * 300_000, None, "a"),
        (2, "w w", None, None),
        (3, "w", None, "unnamed"),
    ]
    plan_df = plan_mix(
        documents(spark, rows), MixConfig({"a": 1, None: 3}, total=10, max_epochs=3)
    )
    assert set(collect_row_counts(plan_df, "doc_id", "target", "copies")) == {
        (1, 900_000, 3),
        (2, 6, 3),
        (3, 0, 0),
    }


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), DEFAULT_MIX).isEmpty()
