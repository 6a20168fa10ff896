"""The join helpers shuffle document text once and never send a hot key to a single partition."""

from pyspark.sql.functions import col, lit

from clickmill.llm.rows import (
    document_key,
    salted_join,
    replicate_rows_by_key,
    with_group_minimum,
)
from clickmill.sources.storage import materialize
from tests.llm.corpora import documents, collect_row_counts
from tests.test_scaling import max_partition_size, get_query_plan


def test_row_replication_shuffles_each_side_once(cramped_spark):
    docs_df = materialize(
        documents(cramped_spark, [(1, "a"), (1, "a"), (None, "b")]), "docs"
    )
    join_key = document_key("doc_id", "text")
    copy_counts_df = materialize(
        docs_df.select(join_key.alias("key"), lit(70_000).alias("copies")).distinct(),
        "wanted",
    )
    replicated_df = replicate_rows_by_key(docs_df, join_key, copy_counts_df)
    assert get_query_plan(replicated_df).count("- Exchange ") == 2
    assert set(
        collect_row_counts(replicated_df.groupBy("doc_id", "text").count(), "*")
    ) == {(1, "a", 70_000), (None, "b", 70_000)}


def test_skewed_key_is_spread_across_partitions_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(3, 30_003).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(5).selectExpr("id AS key", "id + 3 AS least"),
        "key",
        ["id"],
    )
    for result_df in (
        joined_df,
        with_group_minimum(skewed_df, "key", col("id"), "least", ["id"]),
    ):
        assert (result_df.count(), result_df.filter("least = 3").count()) == (
            30_000,
            10_000,
        )
        assert max_partition_size(result_df) < 8000
