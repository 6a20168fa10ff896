"""Size limits for tasks and broadcasts. Each limit can be overridden in the Spark configuration."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.clickmill.rowsPerTask"
MAX_BROADCAST_ROWS = "spark.clickmill.maxBroadcastRows"
MAX_BLOCKS = "spark.clickmill.maxBlocks"
_DEFAULTS = {
    ROWS_PER_TASK: 2_000_000,
    MAX_BROADCAST_ROWS: 1_000_000,
    MAX_BLOCKS: 262_144,
}

# Below these sizes, task startup overhead dominates, especially if the task starts a Python worker.
MIN_ROWS_PER_TASK = 10_000
MIN_ROWS_PER_ARROW_TASK = 60_000

# Number of rows a task can safely hold regardless of their memory weight.
_SAFE_ROW_COUNT = 100_000


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value of ``ROWS_PER_TASK``, ``MAX_BROADCAST_ROWS`` or ``MAX_BLOCKS``."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def task_count(
    spark: SparkSession,
    row_count: int,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
    weight: int = 1,
) -> int:
    """Return the number of tasks for ``row_count`` rows that bounds task size and keeps the cores busy.

    ``weight`` is the memory footprint of one row as a multiple of a standard row's.
    """
    cores = spark.sparkContext.defaultParallelism
    row_limit = limit(spark, ROWS_PER_TASK)
    weighted_row_limit = max(row_limit // weight, min(row_limit, _SAFE_ROW_COUNT))
    tasks_for_parallelism = min(cores, math.ceil(row_count / min_rows_per_task))
    tasks_for_memory = math.ceil(row_count / weighted_row_limit)
    if weighted_row_limit < row_limit and tasks_for_memory > cores:
        # Round up to full waves: these tasks are slow, so a partial last wave would leave cores idle for a long time.
        return cores * math.ceil(tasks_for_memory / cores)
    return max(1, tasks_for_parallelism, tasks_for_memory)


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan to one partition per core before expensive per-row work. Large scans are unchanged."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if len(scan_df.inputFiles()) >= cores or scan_df.rdd.getNumPartitions() >= cores:
        return scan_df
    return scan_df.repartition(cores)


def rebalance(
    df: DataFrame,
    row_count: int,
    min_rows_per_task: int = MIN_ROWS_PER_ARROW_TASK,
    weight: int = 1,
) -> DataFrame:
    """Like ``spread``, but for a slice of an ordered table, which spans only a few partitions unless it is large.

    ``weight`` must be the weight those partitions were sized for, so they are never merged into larger ones.
    """
    spark = df.sparkSession
    num_partitions = task_count(spark, row_count, min_rows_per_task, weight)
    return (
        df.repartition(num_partitions)
        if 2 < num_partitions <= spark.sparkContext.defaultParallelism
        else df
    )
