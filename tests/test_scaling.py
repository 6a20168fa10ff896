"""Test the query plan properties needed to scale to large, skewed logs."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from clickmill.functions.packing import pack_low_bits, unpack_low_bits
from clickmill.operators import skew
from clickmill.operators.features import add_features
from clickmill.operators.group_stats import Count, DistinctCount, add_group_stats
from clickmill.operators.ordering import RowOrder
from clickmill.operators.ranking import auc_from_partial_counts, mean_rank_share
from clickmill.operators.sequences import Earlier, NextGap
from clickmill.operators.sizing import MAX_BROADCAST_ROWS, ROWS_PER_TASK
from clickmill.plans import feature_reports, model_reports, saved_scoring
from clickmill.plans.feature_table import (
    NextClickCache,
    add_click_features,
    feature_overflow_report,
)
from clickmill.plans.group_features import holdout_safe_rates
from clickmill.plans.model_reports import saved_model_auc
from clickmill.plans.sequence_features import coarse_running_counts, past_only_features
from clickmill.sources.storage import write_table
from clickmill.sources.tables import ClickTables
from tests.made_up_tables import write_synthetic_tables


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def max_partition_size(df) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(struct(*df.columns))
    )
    return max(row.size for row in sizes_df.collect())


def test_feature_table_shuffles_twice_and_runs_in_jvm(spark, medium_dir):
    plan = get_query_plan(
        add_click_features(ClickTables(spark, medium_dir).clicks(), rates=True)
    )
    assert plan.count("- Exchange ") == 2
    assert plan.count("- Sort ") == 7
    assert not any(
        operator in plan
        for operator in (
            "SinglePartition",
            "Python",
            "Arrow",
            "NestedLoop",
            "Cartesian",
        )
    )


def test_coarse_running_counts_avoid_joins(spark, medium_dir):
    plan = get_query_plan(coarse_running_counts(spark, medium_dir))
    assert "Join" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_hot_key_is_split_across_partitions(spark, configure):
    configure({ROWS_PER_TASK: 3000})
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id DIV 9) AS key", "id % 50 AS code"
    )
    features = [Earlier("place", ["key"]), DistinctCount("codes", ["key"], "code")]
    for shard_key in ("key", None):
        assert (
            max_partition_size(
                add_features(df, features, RowOrder(df, ["id"]), shard_key)
            )
            < 5000
        )


def test_blocks_are_balanced_with_skewed_sort_keys(spark, configure):
    configure({ROWS_PER_TASK: 2000})
    df = spark.range(20_000).selectExpr(
        "IF(id < 19990, id, id * 100000000000000) AS seq"
    )
    assert max_partition_size(RowOrder(df, ["seq"]).number(df)) < 3000


def test_aggregates_are_fully_broadcast_only_within_row_limit(spark, configure):
    configure({MAX_BROADCAST_ROWS: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(100).selectExpr("id % 10 AS few", "id % 11 AS many")
    assert "SortMergeJoin" not in get_query_plan(
        add_group_stats(df, [Count("size", ["few"])])
    )
    assert "SortMergeJoin" in get_query_plan(
        add_group_stats(df, [Count("size", ["many"])])
    )


def test_shuffle_join_handles_skew_without_adaptive_execution(spark, configure):
    configure(
        {
            MAX_BROADCAST_ROWS: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    counts_df = add_group_stats(df, [Count("group_size", ["key"])])
    assert dict(counts_df.groupBy("group_size").count().collect()) == {
        10_000: 10_000,
        1: 20_000,
    }
    assert max_partition_size(counts_df) < 6000


def test_recomputation_is_deterministic_after_executor_storage_loss(
    cramped_spark, odd_dir
):
    features_df = past_only_features(cramped_spark, odd_dir)
    expected = sorted(features_df.collect())

    spark_env = cramped_spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in cramped_spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(features_df.collect()) == expected


def test_hot_key_threshold_is_half_of_rows_per_task_at_any_scale(spark):
    assert [skew.hot_key_threshold(spark, 10**power) for power in (9, 11, 13)] == [
        1_000_000
    ] * 3


def test_marks_all_hot_keys_when_key_list_limit_is_exceeded(cramped_spark, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_NAMED_KEYS", 3)
    df = cramped_spark.range(5000).selectExpr(
        "id", "IF(id < 4000, nullif(id % 20, 0), id) AS key"
    )
    marked_df = skew.mark_hot_keys(df, "key", 5000)
    assert sorted(marked_df.select("id", "_heavy").collect()) == [
        (row_id, row_id < 4000) for row_id in range(5000)
    ]


def test_all_aggregates_share_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr("id % 2 AS a", "id % 3 AS b", "id % 5 AS c")
    stats = [
        Count("of_a", ["a"]),
        Count("of_both", ["b", "a"]),
        DistinctCount("bs", ["a"], "b"),
        Count("of_c", ["c"]),
    ]
    result_df = add_group_stats(df.mapInArrow(count_scanned_rows, df.schema), stats)
    assert rows_scanned.value == 100
    assert (
        result_df.select("of_a", "of_both", "bs", "of_c")
        .where("a + b + c = 0")
        .collect()
        == [(50, 17, 3, 20)] * 4
    )


def test_cached_next_click_gaps_add_no_shuffle(spark, medium_dir, tmp_path):
    clicks_df = ClickTables(spark, medium_dir).clicks()
    cached_gaps = NextClickCache(str(tmp_path), clicks_df).save(
        clicks_df.withColumn("nextclick", col("seq"))
    )
    plan = get_query_plan(add_click_features(clicks_df, next_clicks=cached_gaps))
    assert (plan.count("- Exchange "), plan.count("Join ")) == (2, 1)


def test_hot_ip_only_in_test_log_is_split_across_partitions(spark, configure, tmp_path):
    train_rows = [{"seq": seq, "ip": seq, "is_attributed": 0} for seq in range(1, 100)]
    data_dir = write_synthetic_tables(tmp_path / "data", train_log=train_rows)
    test_df = spark.range(0, 9000, numPartitions=40).selectExpr(
        "id AS seq", "IF(id % 2 = 0, 0, id) AS ip"
    )
    test_df = test_df.unionByName(
        ClickTables(spark, data_dir).test_log().limit(0), allowMissingColumns=True
    )
    configure(
        {
            MAX_BROADCAST_ROWS: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    with mock.patch.object(ClickTables, "test_log", return_value=test_df):
        assert max_partition_size(holdout_safe_rates(spark, data_dir)) < 2500


def generate_clicks(spark, num_rows: int):
    code_exprs = [
        f"CAST(id % 3 AS int) AS {name}"
        for name in ("app", "device", "os", "channel", "is_attributed")
    ]
    time_expr = "TIMESTAMP_NTZ '2023-05-30 10:00:00' AS click_time"
    return spark.range(num_rows).selectExpr(
        "id AS seq", "false AS is_test", "id % 9973 AS ip", *code_exprs, time_expr
    )


def test_wide_feature_rows_use_fewer_rows_per_task(spark, configure):
    configure({ROWS_PER_TASK: 400_000})
    num_rows = 200_000 * spark.sparkContext.defaultParallelism
    task_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM",
        get_query_plan(add_click_features(generate_clicks(spark, num_rows))),
    )
    assert [num_rows // int(num_tasks) for num_tasks in task_counts] == [
        100_000,
        100_000,
    ]


def test_overflow_report_splits_hot_ip_into_blocks_sized_for_wide_rows(
    spark, configure
):
    configure({ROWS_PER_TASK: 400_000})
    num_cores = spark.sparkContext.defaultParallelism
    clicks_df = generate_clicks(spark, 101_000 * num_cores).withColumn(
        "ip", (col("seq") > 0).cast("bigint")
    )
    with mock.patch.object(ClickTables, "clicks", return_value=clicks_df):
        plan = get_query_plan(feature_overflow_report(spark, "unused"))
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(2 * num_cores)] * 2


def test_shuffle_uses_lossless_bit_packing(spark):
    assert "_low_2" in get_query_plan(
        add_click_features(generate_clicks(spark, 10)), "formatted"
    )
    names = [f"count{index}" for index in range(7)]
    values = [
        (0, None),
        (None, 1),
        (1023, 1024),
        (-1, -1025),
        (2**31 - 1, 2**63 - 1),
        (-(2**31), -(2**63)),
    ]
    schema = ", ".join(["code int", *(f"{name} bigint" for name in names)])
    df = spark.createDataFrame([(code, *[count] * 7) for code, count in values], schema)
    unpacked_df = unpack_low_bits(pack_low_bits(df, df.columns), df.columns)
    assert (unpacked_df.dtypes, unpacked_df.collect()) == (df.dtypes, df.collect())


def test_published_tables_are_compressed_with_zstandard(spark, tmp_path):
    files = write_table(spark.range(10), f"{tmp_path}/table").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_key_sets_containing_ip_reuse_ip_partitioning(spark):
    clicks_df = generate_clicks(spark, 30_000).repartition(4, "ip")
    groups_df = feature_reports._aggregate_by_key_sets(
        clicks_df, [("ip",), ("ip", "app"), ("ip", "app", "os")]
    )
    assert get_query_plan(groups_df).count("- Exchange ") == 1
    assert dict(groups_df.groupBy("id").count().collect()) == {
        1: 9973,
        3: 3 * 9973,
        11: 3 * 9973,
    }


def test_hot_key_history_is_counted_without_being_shuffled(spark, configure):
    configure({ROWS_PER_TASK: 1000})
    df = spark.range(10_000).selectExpr("id", "0 AS key")
    result = add_features(
        df, [Earlier("place", ["key"])], RowOrder(df, ["id"]), "key", since=9500
    ).collect()
    assert 500 <= len(result) < 2000
    assert sorted(result) == [
        (row_id, 0, row_id) for row_id in range(10_000 - len(result), 10_000)
    ]


def test_hot_key_gaps_avoid_sorting_entire_input_partition(spark, configure):
    configure({ROWS_PER_TASK: 1000})
    df = spark.range(0, 5000, numPartitions=1).selectExpr("id", "id % 2 AS key")
    gaps_df = add_features(
        df, [NextGap("gap", ["key"], "id", stand_in=None)], RowOrder(df, ["id"])
    )
    assert not re.search(
        r"- Sort (?:(?!Exchange).)*Range", get_query_plan(gaps_df), re.DOTALL
    )
    assert dict(gaps_df.groupBy("gap").count().collect()) == {2: 4998, None: 2}


@pytest.fixture
def one_partition_spark(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, 4000)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def get_range_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"rangepartitioning\(.*, (\d+)\), REPARTITION", get_query_plan(df)
        )
    ]


def test_margin_ranking_scales_beyond_session_shuffle_partitions(
    one_partition_spark, small_dir
):
    (num_partitions,) = get_range_partition_counts(
        saved_model_auc(one_partition_spark, small_dir)
    )
    assert num_partitions > 1


def test_partial_counts_with_same_score_are_treated_as_ties(spark, configure):
    configure({ROWS_PER_TASK: 10})
    counts_df = spark.range(40).selectExpr(
        "'m' AS name", "id DIV 10 * 1D AS score", "id % 2 AS positives"
    )
    auc_df = auc_from_partial_counts(
        counts_df.withColumn("negatives", 1 - col("positives")), ["name"]
    )
    assert get_range_partition_counts(auc_df) == [4]
    assert auc_df.collect() == [("m", 20, 20, 0.5)]


def count_blocks_and_tasks(
    spark, data_dir, module, query: str, step: str
) -> tuple[int, int]:
    """Run `query` on two full feature blocks per core; return the block count and the partition count at `step`."""
    session = spark.newSession()
    num_blocks = 2 * spark.sparkContext.defaultParallelism
    session.conf.set(ROWS_PER_TASK, 400_000)
    features_and_count = (
        session.range(0, 100_000 * num_blocks, numPartitions=num_blocks),
        100_000 * num_blocks,
    )
    with mock.patch.object(module, "split_features", return_value=features_and_count):
        with mock.patch.object(
            module, step, side_effect=InterruptedError
        ) as stub, pytest.raises(InterruptedError):
            getattr(module, query)(session, data_dir)
    return num_blocks, stub.call_args.args[0].rdd.getNumPartitions()


def test_feature_blocks_are_not_coalesced_for_scoring(spark, small_dir):
    num_blocks, num_tasks = count_blocks_and_tasks(
        spark, small_dir, saved_scoring, "saved_model_scores", "score"
    )
    assert num_tasks == num_blocks


def test_predictor_ranking_scales_beyond_session_shuffle_partitions(
    one_partition_spark, small_dir
):
    (num_partitions,) = get_range_partition_counts(
        feature_reports.predictor_auc_screen(one_partition_spark, small_dir)
    )
    assert num_partitions > 1


def test_rank_blending_partitions_scale_with_score_count(one_partition_spark):
    scores_df = one_partition_spark.range(40_000).selectExpr(
        "id DIV 2 AS click", "id % 2 AS model", "id DIV 4 AS score"
    )
    blend = (
        mean_rank_share(scores_df, [], "model", "share")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert blend.task.value_counts().max() < 5000
    assert sorted(zip(blend.click, blend.share)) == [
        (click, (click // 2 * 2 + 1) / 20_000) for click in range(20_000)
    ]


def test_feature_blocks_are_not_coalesced_for_blending(spark, small_dir):
    num_blocks, num_tasks = count_blocks_and_tasks(
        spark, small_dir, saved_scoring, "blended_submission", "score"
    )
    assert num_tasks == num_blocks


@pytest.mark.parametrize(
    ("query", "step"),
    [
        ("score_contributions", "mean_contributions"),
        ("early_stopping_rounds", "auc_curves"),
    ],
)
def test_feature_blocks_are_not_coalesced_for_model_reports(
    spark, small_dir, query, step
):
    num_blocks, num_tasks = count_blocks_and_tasks(
        spark, small_dir, model_reports, query, step
    )
    assert num_tasks == num_blocks
