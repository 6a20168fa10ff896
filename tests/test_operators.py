"""Test the generic operators against brute-force references for every execution strategy."""

import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, corr, count, lit

from clickmill.operators import group_stats, sequences
from clickmill.operators.correlation import pairwise_correlations
from clickmill.operators.features import add_features
from clickmill.operators.ordering import RowOrder
from clickmill.operators.ranking import auc_from_counts, roc_auc
from clickmill.operators.sizing import MAX_BROADCAST_ROWS, ROWS_PER_TASK
from clickmill.operators.splits import head_split, tail_split
from clickmill.sources.tables import create_local_df

EVENTS_SCHEMA = {"at": "bigint", "user": "string", "kind": "int", "amount": "int"}
KEYS = ("user", "kind")
EVENT_STRATEGY = st.tuples(
    st.sampled_from(["a", "a", "b", None]),
    st.sampled_from([0, None]),
    st.integers(-3, 3) | st.none(),
)
FEATURES = [
    group_stats.Count("size", KEYS),
    group_stats.Count("filled", KEYS, "amount"),
    group_stats.DistinctCount("different", KEYS, "amount"),
    group_stats.Mean("mean", KEYS, "amount"),
    group_stats.Variance("variance", KEYS, "amount"),
    group_stats.SmallIntVariance("exact_variance", KEYS, "amount"),
    group_stats.WeightedRate("rate", KEYS, "CAST(amount > 0 AS int)"),
    sequences.Earlier("place", KEYS),
    sequences.Earlier("mean_so_far", KEYS, "amount", group_stats.Mean),
    sequences.PrecedingMax("record", KEYS, "amount"),
    sequences.NextGap("gap", KEYS, "amount", stand_in=100),
    sequences.PreviousRow("previous", KEYS, "amount"),
    *sequences.preceding_distinct_features("seen", KEYS, "amount", ["at"]),
]


def reference_features(event, events):
    at, *key, current_amount = event
    group = sorted(
        (other[0], other[-1]) for other in events if list(other[1:-1]) == key
    )
    amounts = [amount for _, amount in group if amount is not None]
    preceding = [amount for position, amount in group if position < at]
    non_null_preceding = [amount for amount in preceding if amount is not None]
    next_amount = next((amount for position, amount in group if position > at), 100)
    variance = statistics.variance(amounts) if len(amounts) > 1 else None
    return {
        "size": len(group),
        "filled": len(amounts),
        "different": len(set(amounts)),
        "mean": statistics.mean(amounts) if amounts else None,
        "variance": variance,
        "exact_variance": variance,
        "rate": (
            statistics.mean(a > 0 for a in amounts) * math.log(len(amounts), 100_000)
            if amounts
            else None
        ),
        "place": len(preceding),
        "mean_so_far": (
            statistics.mean(non_null_preceding) if non_null_preceding else None
        ),
        "record": max(non_null_preceding, default=None),
        "gap": (
            None
            if current_amount is None or next_amount is None
            else next_amount - current_amount
        ),
        "previous": preceding[-1] if preceding else "no row",
        "seen": len(set(non_null_preceding)),
    }


@pytest.mark.parametrize(
    ("shard_key", "limits"),
    [
        pytest.param("user", {}, id="windows"),
        pytest.param("user", {ROWS_PER_TASK: 9}, id="heavy-keys"),
        pytest.param(
            None, {ROWS_PER_TASK: 5, MAX_BROADCAST_ROWS: 0}, id="blocks-and-joins"
        ),
    ],
)
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(EVENT_STRATEGY, min_size=25, max_size=45))
def test_features_match_brute_force(spark, configure, shard_key, limits, values):
    configure(limits)
    events = [((index * 37) % 101 - 50, *row) for index, row in enumerate(values)]
    df = create_local_df(spark, events, EVENTS_SCHEMA)
    result = add_features(df, FEATURES, RowOrder(df, ["at"]), shard_key).collect()
    assert sorted(row.at for row in result) == sorted(event[0] for event in events)
    for row in result:
        expected = reference_features([row[name] for name in EVENTS_SCHEMA], events)
        actual = row.asDict() | {
            "previous": "no row" if row.previous is None else row.previous.value
        }
        assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_rejects_unsupported_feature_definitions():
    with pytest.raises(ValueError, match="cannot be accumulated"):
        sequences.Earlier("spread", KEYS, "amount", group_stats.Variance)
    with pytest.raises(ValueError, match="own keys"):
        group_stats.DistinctCount("kinds", KEYS, "kind")


def test_variance_of_equal_values_is_exactly_zero(spark):
    df = spark.range(0, 997, numPartitions=7).select(
        lit(1).alias("key"), lit(1_234_567.1).alias("value")
    )
    result_df = group_stats.add_group_stats(
        df, [group_stats.Variance("variance", ["key"], "value")]
    )
    assert [
        row.variance for row in result_df.select("variance").distinct().collect()
    ] == [0.0]


@pytest.mark.parametrize("rows_per_task", [1, 7, 1000])
def test_row_numbers_lags_and_ranges_across_block_boundaries(
    spark, configure, rows_per_task
):
    configure({ROWS_PER_TASK: rows_per_task})
    positions = sorted(
        (name, 2**60 + offset) for name in ("B", 'a "b"', "é") for offset in range(9)
    )
    df = create_local_df(
        spark, positions[::-1], {"file": "string", "line": "bigint"}
    ).repartition(3)
    order = RowOrder(df, ["file", "line"])
    lagged_lines = [None, *(line for _, line in positions)]
    expected = [
        (*position, index, lagged_lines[index])
        for index, position in enumerate(positions)
    ]

    assert (
        sorted(map(tuple, order.number(df, lags={"last": "line"}).collect()))
        == expected
    )
    assert (
        sorted(
            map(
                tuple,
                order.number(df, lags={"last": "line"}, span=range(7, 15)).collect(),
            )
        )
        == expected[7:15]
    )
    for start, length in [(0, 3), (8, 11), (20, None), (26, 50), (5, 0), (40, 1)]:
        assert (
            sorted(map(tuple, df.filter(order.between(start, length)).collect()))
            == positions[start:][:length]
        )


def test_splits_assign_rows_by_position(spark):
    df = spark.range(10).select((col("id") * col("id")).alias("seq"))
    order = RowOrder(df, ["seq"])

    def get_split_initials(split):
        return "".join(row[0][0] for row in df.orderBy("seq").select(split).collect())

    assert get_split_initials(tail_split(order)) == "tttttttttv"
    assert get_split_initials(tail_split(order, valid_rows=4)) == "ttttttvvvv"
    assert get_split_initials(head_split(order)) == "vvvttttttt"
    with pytest.raises(ValueError, match="no training rows"):
        tail_split(order, valid_rows=10)


def test_auc_handles_ties_and_extreme_scores(spark):
    extremes = [
        -math.inf,
        -1e300,
        -1.0,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1.0,
        1 + 2**-52,
        1e300,
        math.inf,
    ]
    groups = {
        "ties": [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, None), (None, 1)],
        "one class": [(0.1, 0), (0.2, 0)],
        "extremes": [(value, index % 2) for index, value in enumerate(extremes)]
        + [(1e300, 1)],
    }
    records = [(name, *row) for name, rows in groups.items() for row in rows]
    df = create_local_df(
        spark, records, {"name": "string", "value": "double", "label": "int"}
    )
    positives, negatives = (
        [value for value, label in groups["extremes"] if label == target]
        for target in (1, 0)
    )
    pairwise_auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = dict(roc_auc(df, ["name"], "value", "label").select("name", "auc").collect())
    assert auc == {
        "ties": 0.875,
        "one class": None,
        "extremes": pytest.approx(pairwise_auc),
    }


def test_auc_pair_count_does_not_overflow_bigint(spark):
    counts = [("all", 1.0, 10**11, 3 * 10**12), ("all", 9.0, 3 * 10**11, 10**12)]
    schema = {
        "name": "string",
        "score": "double",
        "positives": "bigint",
        "negatives": "bigint",
    }
    assert auc_from_counts(
        create_local_df(spark, counts, schema), ["name"]
    ).first().auc == pytest.approx(0.75)


def test_correlation_is_numerically_stable_and_null_for_zero_variance(spark):
    rows = [
        (3e9 + offset, 3e9 - offset, 1.0 if offset < 40 else None, None)
        for offset in range(50)
    ]
    df = create_local_df(spark, rows, dict.fromkeys("abcd", "double"))
    result = {
        row[0] + row[1]: tuple(row[2:])
        for row in pairwise_correlations(df, "abcd").collect()
    }
    assert result.pop("ab") == (50, pytest.approx(-1, abs=1e-9))
    assert result == {
        "ac": (40, None),
        "bc": (40, None),
        "ad": (0, None),
        "bd": (0, None),
        "cd": (0, None),
    }


def test_correlation_merges_chunks_of_large_partition(spark):
    df = spark.range(0, 600_000, numPartitions=2).selectExpr(
        "id AS a", "IF(id % 7 = 0, NULL, id % 200000) AS b"
    )
    expected = df.agg(count("b"), corr("a", "b")).first()
    assert pairwise_correlations(df, ["a", "b"]).first()[2:] == pytest.approx(
        expected, rel=1e-12
    )
