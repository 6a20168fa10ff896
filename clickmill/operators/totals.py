"""Incremental updates to stored counts and sums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from clickmill.sources.keyed_table import KeyedTable
from clickmill.sources.storage import materialize


def compute_updated_totals(table: KeyedTable, deltas_df: DataFrame) -> DataFrame:
    """Return the updated totals for the keys in ``deltas_df``, whose non-key columns are signed amounts to add."""
    sum_aggs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in deltas_df.columns
        if name not in table.keys
    ]
    net_deltas_df = deltas_df.groupBy(*table.keys).agg(*sum_aggs)
    if table.next_version == 0:
        return net_deltas_df
    net_deltas_df = materialize(net_deltas_df, "net-changes")
    stored_df = table.read(among=net_deltas_df.select(*table.keys)).select(
        *net_deltas_df.columns
    )
    return stored_df.unionByName(net_deltas_df).groupBy(*table.keys).agg(*sum_aggs)
