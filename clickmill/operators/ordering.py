"""Global row ordering for tables too large to sort in one task.

Rows are range-partitioned into *blocks* that each fit in one task. A row's block is determined by its
sort key, so it is stable across scans and retries. Order-dependent operations run within each block,
and only one summary per block is exchanged between them.
"""

import bisect
import itertools
import json
import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from clickmill.operators import sizing

log = logging.getLogger(__name__)

BLOCK_COL = "_block"

# Sample sizes for choosing block boundaries. They affect task balance but never the results.
_PROBES_PER_BLOCK = 32
_MIN_PROBES = 4096


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


class RowOrder:
    """A total ordering of ``rows`` by ``columns``, which must form a unique key of non-null integers, booleans or strings.

    Block sizes and boundaries are computed lazily from the sort columns alone. They can be reused for any table
    with the same rows and additional columns, so expensive features are never computed just for ordering.
    Blocks are sized for rows that use ``weight`` times the memory of an input row.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], weight: int = 1):
        self.columns = tuple(columns)
        self._weight = weight
        self._positions = rows.select(*columns)

    @property
    def position(self) -> Column:
        """The sort key as a comparable struct."""
        return struct(*self.columns)

    @cached_property
    def row_count(self) -> int:
        """The total number of rows."""
        return self._positions.count()

    @cached_property
    def _edges(self) -> list[dict]:
        """The inclusive upper bound of each block but the last. Bounds are plan literals, so their count is capped."""
        spark = self._positions.sparkSession
        num_blocks = sizing.task_count(spark, self.row_count, weight=self._weight)
        max_blocks = sizing.limit(spark, sizing.MAX_BLOCKS)
        if num_blocks > max_blocks:
            log.warning(
                "Blocks will hold %d rows each; raise %s for fewer.",
                self.row_count // max_blocks,
                sizing.MAX_BLOCKS,
            )
            num_blocks = max_blocks
        if num_blocks == 1:
            return []
        fraction = min(
            1.0, max(_MIN_PROBES, _PROBES_PER_BLOCK * num_blocks) / self.row_count
        )
        sample = self._positions.sample(fraction, seed=0).toArrow()
        sample = sample.sort_by([(name, "ascending") for name in self.columns])
        return sample.take(
            sorted(
                {len(sample) * block // num_blocks for block in range(1, num_blocks)}
            )
        ).to_pylist()

    @cached_property
    def _offsets(self) -> list[int]:
        """The number of rows preceding each block."""
        if not self._edges:
            return [0]
        sizes = dict(
            self.with_block(self._positions).groupBy(BLOCK_COL).count().collect()
        )
        return list(
            itertools.accumulate(
                (sizes[block] for block in range(len(self._edges))), initial=0
            )
        )

    def measure(self) -> "RowOrder":
        """Eagerly compute block boundaries and offsets, to overlap with other work or share them between threads."""
        self._block_of(0)
        return self

    def with_block(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID using a binary search over the block boundaries."""
        rows = rows.withColumn(BLOCK_COL, lit(0))
        for level in reversed(range(len(self._edges).bit_length())):
            exceeds_bound = ~self._up_to(
                self._edge_of_block(self._edges[2**level - 1 :: 2 ** (level + 1)])
            )
            rows = rows.withColumn(
                BLOCK_COL, col(BLOCK_COL) * 2 + when(exceeds_bound, 1).otherwise(0)
            )
        return rows

    def by_block(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by their existing block ID so that partition ``i`` holds block ``i``."""
        return rows.repartitionById(len(self._edges) + 1, BLOCK_COL)

    def blocks_from(self, index: int) -> tuple[int, Column]:
        """Return the block containing row ``index`` and a predicate matching that block and all later ones."""
        first_block = self._block_of(index)
        return first_block, self._in_blocks(first_block, len(self._edges))

    def number(
        self,
        rows: DataFrame,
        output_col: str = "row_id",
        lags: Mapping[str, str] | None = None,
        span: range | None = None,
        attach: DataFrame | None = None,
    ) -> DataFrame:
        """Add a consecutive, zero-based row index using a single shuffle.

        ``lags`` maps output columns to source columns to lag by one row across the whole table.
        To support this, the last row of each block is replicated to the next block.
        If ``span`` is given, only rows in that index range are returned, and only their blocks are shuffled.
        ``attach`` holds the sort key and extra columns for every row, and is joined in the same shuffle.
        """
        if attach is not None:
            rows = rows.unionByName(
                attach.withColumn("_attached", lit(True)), allowMissingColumns=True
            )
        in_span = lit(True)
        if span is not None:
            rows = rows.filter(
                self._in_blocks(
                    self._block_of(span.start - 1), self._block_of(span.stop - 1)
                )
            )
            in_span = col(output_col).between(span.start, span.stop - 1)
        rows = self.with_block(rows).withColumn("_guest", lit(0))
        if lags and self._edges:
            bound_matches = [
                col(name) == value
                for name, value in self._edge_of_block(self._edges).items()
            ]
            replicas = when(reduce(and_, bound_matches), lit([0, 1])).otherwise(
                lit([0])
            )
            rows = rows.withColumn("_guest", explode(replicas)).withColumn(
                BLOCK_COL, col(BLOCK_COL) + col("_guest")
            )
        block_window = Window.partitionBy(BLOCK_COL).orderBy(*self.columns)
        running_count = F.sum(1 - col("_guest")).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        columns = {
            output_col: get(_array_literal(self._offsets, LongType()), col(BLOCK_COL))
            + running_count
            - 1
        }
        columns |= {
            lag_col: lag(source_col).over(block_window)
            for lag_col, source_col in (lags or {}).items()
        }
        rows = self.by_block(rows)
        if attach is not None:
            pair_window = Window.partitionBy(BLOCK_COL).orderBy(
                *self.columns, asc_nulls_last("_attached")
            )
            values = {
                column: lag(column).over(pair_window)
                for column in attach.columns
                if column not in self.columns
            }
            rows = (
                rows.withColumns(values).filter(isnull("_attached")).drop("_attached")
            )
        return (
            rows.withColumns(columns)
            .filter(in_span & (col("_guest") == 0))
            .drop(BLOCK_COL, "_guest")
        )

    def before(self, index: int) -> Column:
        """Return a predicate matching the first ``index`` rows.

        It compares the sort columns with literals, so it needs no shuffle and can be pushed down to a Parquet scan.
        """
        if index <= 0 or index >= self.row_count:
            return lit(index > 0)
        return self._up_to(self._position_at(index - 1))

    def between(self, start: int, length: int | None = None) -> Column:
        """Return a predicate matching ``length`` rows from index ``start``, or all remaining rows if it is None."""
        if start < 0 or (length is not None and length < 0):
            raise ValueError(
                f"A row range needs a start and a length of 0 or more, not {start} and {length}."
            )
        return (
            ~self.before(start)
            if length is None
            else ~self.before(start) & self.before(start + length)
        )

    def _edge_of_block(self, bounds: Sequence[Mapping]) -> dict[str, Column]:
        """Look up each row's entry in ``bounds`` by block ID, returning nulls if the ID is out of range."""
        return {
            field.name: get(
                _array_literal([bound[field.name] for bound in bounds], field.dataType),
                col(BLOCK_COL),
            )
            for field in self._positions.schema
        }

    def _up_to(self, upper_bound: Mapping) -> Column:
        *leading_cols, last_col = self.columns
        condition = col(last_col) <= upper_bound[last_col]
        for name in reversed(leading_cols):
            condition = (col(name) < upper_bound[name]) | (
                (col(name) == upper_bound[name]) & condition
            )
        return condition

    def _block_of(self, index: int) -> int:
        return max(0, bisect.bisect_right(self._offsets, index) - 1)

    def _in_blocks(self, first: int, last: int) -> Column:
        above_lower_bound = (
            ~self._up_to(self._edges[first - 1]) if first > 0 else lit(True)
        )
        return (
            above_lower_bound & self._up_to(self._edges[last])
            if last < len(self._edges)
            else above_lower_bound
        )

    def _position_at(self, index: int) -> dict:
        row_df = self.number(self._positions, "_place", span=range(index, index + 1))
        (row,) = row_df.select(*self.columns).collect()
        return row.asDict()
