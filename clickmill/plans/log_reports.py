"""Pre-run data quality checks and traffic reports for the click logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickmill.functions.keys import composite_key, hash_bucket
from clickmill.functions.statistics import count_where, label_counts, weighted_rate
from clickmill.functions.times import epoch_seconds, hour_start, with_time_fields
from clickmill.operators.features import add_features
from clickmill.operators.joins import broadcast_if_small
from clickmill.operators.ordering import RowOrder
from clickmill.operators.sequences import PrecedingMax
from clickmill.operators.splits import combine_logs, head_split, tail_split
from clickmill.plans import catalogue
from clickmill.schemas import CLICK_SCHEMA, FILE_ORDER, KEY_COLUMNS, LABEL, VALUE_LIMITS
from clickmill.sources.tables import ClickTables, create_local_df

_PROFILED_COLUMNS = {"train": (*KEY_COLUMNS, LABEL), "test": (*KEY_COLUMNS, "click_id")}


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each integer column in both logs: null count, range, cardinality and most frequent value."""
    tables = ClickTables(spark, data_dir)
    group_keys = ["log_name", "column_name"]
    placeholder_rows = [
        (log_name, column, 0)
        for log_name, columns in _PROFILED_COLUMNS.items()
        for column in columns
    ]
    value_counts = create_local_df(
        spark,
        placeholder_rows,
        {"log_name": "string", "column_name": "string", "count": "bigint"},
    )
    for log_name, log_df in (
        ("train", tables.train_log()),
        ("test", tables.test_log()),
    ):
        unpivoted_df = log_df.unpivot(
            lit(log_name).alias("log_name"),
            list(_PROFILED_COLUMNS[log_name]),
            "column_name",
            "value",
        )
        value_counts = value_counts.unionByName(
            unpivoted_df.groupBy(*group_keys, "value").count(), allowMissingColumns=True
        )

    value = col("value")
    has_value = isnotnull("value")
    upper_bound = map_from_arrays(
        lit(list(VALUE_LIMITS)), lit(list(VALUE_LIMITS.values()))
    )[col("column_name")]
    most_frequent = F.min(
        when(has_value, struct((-col("count")).alias("rarity"), value))
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        count_where(~has_value, "count").alias("null_rows"),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        count_where(~value.between(0, upper_bound), "count").alias("out_of_range_rows"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
    )


def log_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order clicks (older than a preceding row in the file) and duplicates per log and hour."""
    clicks = (
        ClickTables(spark, data_dir)
        .clicks()
        .select(*FILE_ORDER, *CLICK_SCHEMA, epoch_seconds().alias("second"))
    )
    enriched = add_features(
        clicks,
        [PrecedingMax("latest", ("is_test",), "second")],
        RowOrder(clicks, FILE_ORDER),
    )
    lateness = greatest(col("latest") - col("second"), lit(0))
    distinct_clicks = enriched.groupBy("is_test", *CLICK_SCHEMA).agg(
        count("*").alias("copies"),
        count_if(lateness > 0).alias("late"),
        F.max(lateness).alias("lateness"),
    )
    log_name = when(col("is_test"), "test").otherwise("train")
    return distinct_clicks.groupBy(
        log_name.alias("log_name"), hour_start().alias("hour_start")
    ).agg(
        F.sum("copies").alias("clicks"),
        F.sum("late").alias("late_clicks"),
        F.max("lateness").alias("max_lateness"),
        F.sum(col("copies") - 1).alias("repeated_clicks"),
    )


def holdout_split_report(
    spark: SparkSession, data_dir: str, valid_rows: int | None = None
) -> DataFrame:
    """Report each split's size, class balance, ``seq`` range and time range for the 'tail' and 'head' holdouts."""
    tables = ClickTables(spark, data_dir)
    train_log = tables.train_log()
    order = RowOrder(train_log, ["seq"])
    schemes = {"tail": tail_split(order, valid_rows), "head": head_split(order)}
    test_log = tables.test_log().withColumns(dict.fromkeys(schemes, lit("test")))
    clicks = combine_logs(train_log.withColumns(schemes), test_log)
    by_split = clicks.unpivot(
        ["seq", "click_time", LABEL], list(schemes), "scheme", "split"
    ).groupBy("scheme", "split")
    return by_split.agg(
        count("*").alias("row_count"),
        *label_counts(LABEL),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("click_time").alias("min_time"),
        F.max("click_time").alias("max_time"),
    )


def click_key_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the distinct click keys into 2^26 buckets and count the keys per bucket to measure collisions."""
    key_counts = (
        ClickTables(spark, data_dir)
        .clicks()
        .groupBy(*catalogue.CLICK_KEY)
        .agg(count("*").alias("clicks"))
    )
    key_counts = key_counts.select(
        composite_key(catalogue.CLICK_KEY).alias("click_key"), "clicks"
    )
    bucketed_keys = key_counts.withColumn("bucket", hash_bucket(col("click_key")))
    return bucketed_keys.withColumn(
        "keys_in_bucket", count("*").over(Window.partitionBy("bucket"))
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's train/test total variation distance and the number of test rows with unseen values."""
    clicks = with_time_fields(ClickTables(spark, data_dir).clicks())
    count_exprs = [
        count_if(~col("is_test")).alias("train"),
        count_if("is_test").alias("test"),
    ]
    ((train_rows, test_rows),) = clicks.agg(*count_exprs).collect()
    columns = [*KEY_COLUMNS, "hour", "day"]
    value_counts = (
        clicks.unpivot("is_test", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*count_exprs)
    )
    placeholder_df = create_local_df(
        spark, [(name,) for name in columns], {"column_name": "string"}
    )

    train_count = col("train")
    test_count = col("test")
    distance = (
        F.sum(
            F.abs(
                try_divide(train_count, lit(train_rows))
                - try_divide(test_count, lit(test_rows))
            )
        )
        / 2
    )
    by_column = value_counts.unionByName(
        placeholder_df, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(
        count_if(train_count > 0).alias("train_values"),
        count_if(test_count > 0).alias("test_values"),
        count_if(train_count == 0).alias("unseen_values"),
        count_where(train_count == 0, test_count).alias("unseen_rows"),
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
    )


def suspicious_ips(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` IPs ranked by labelled clicks per conversion, with activity metrics for fraud review."""
    clicks = ClickTables(spark, data_dir).train_log().filter(isnotnull("ip"))
    sort_order = [desc("suspicion"), asc("ip")]
    ip_stats = clicks.groupBy("ip").agg(
        count("*").alias("clicks"), *label_counts(LABEL)
    )
    ip_stats = ip_stats.withColumn(
        "suspicion", col("labelled") / (col("positives") + 1)
    )
    top_ips = broadcast_if_small(ip_stats.orderBy(*sort_order).limit(top))

    dimension_aliases = {"app": "apps", "channel": "channels", "device": "devices"}
    top_ip_clicks = clicks.join(top_ips, "ip", "left_semi").withColumn(
        "hour", floor(epoch_seconds() / 3600)
    )
    value_counts = (
        top_ip_clicks.unpivot("ip", [*dimension_aliases, "hour"], "facet", "value")
        .groupBy("ip", "facet", "value")
        .count()
    )
    dimension = when(isnotnull("value"), col("facet"))
    activity = value_counts.groupBy("ip").agg(
        *[
            count_if(dimension == column).alias(name)
            for column, name in dimension_aliases.items()
        ],
        zeroifnull(F.max(when(dimension == "hour", col("count")))).alias(
            "peak_hour_clicks"
        ),
    )
    report = activity.join(top_ips, "ip").orderBy(*sort_order).limit(top)
    return report.select(
        "ip",
        row_number().over(Window.orderBy(*sort_order)).alias("suspicion_rank"),
        *(
            "suspicion",
            "clicks",
            "labelled",
            "positives",
            *dimension_aliases.values(),
            "peak_hour_clicks",
        ),
    )


def channel_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click volume, distinct IPs, top-IP clicks, rapid repeats and conversion rate per channel and date."""
    clicks = (
        ClickTables(spark, data_dir)
        .clicks()
        .withColumn("click_date", col("click_time").cast("date"))
    )
    enriched = add_features(
        with_time_fields(clicks),
        [catalogue.NEXT_CLICK],
        RowOrder(clicks, FILE_ORDER),
        "ip",
    )
    ip_stats = enriched.groupBy("channel", "click_date", "ip").agg(
        count("*").alias("clicks"),
        count_if(col("nextclick").between(0, 1)).alias("rapid_clicks"),
        *label_counts(LABEL),
    )
    report = ip_stats.groupBy("channel", "click_date").agg(
        F.sum("clicks").alias("clicks"),
        count("ip").alias("ips"),
        zeroifnull(F.max(when(isnotnull("ip"), col("clicks")))).alias("top_ip_clicks"),
        *[
            F.sum(name).alias(name)
            for name in ("rapid_clicks", "labelled", "positives")
        ],
    )
    return report.withColumn("rate", weighted_rate(col("positives"), col("labelled")))
