"""Running totals and lag values that scale to groups of any size.

An ordered window sorts each group in a single task. To avoid that bottleneck, rows are first split into contiguous
slices by sort order, so a large group spans many slices. The window runs within each slice, and the carry-over from
preceding slices is computed from one summary row per group and slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, spark_partition_id, struct

from fundtally.functions.money import or_zero
from fundtally.scratch import materialize

# Shifting 16 bits per level caps each block at 65,536 ids or sub-blocks, regardless of the id distribution.
_ID_BLOCK_SHIFTS = (48, 32, 16)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique within each group.

    ``slices`` lists the columns, from coarsest to finest, that partition each group into contiguous ranges.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[str]

    @classmethod
    def by_ranges(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition rows into slices of roughly equal size, for any sort columns.

        Spark resamples range boundaries on every action, so the partitioned rows are materialized before use.
        """
        partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order_cols, ["_slice"])

    @classmethod
    def by_id(cls, df: DataFrame, keys: Sequence[str], id_col: str) -> "OrderedGroups":
        """Split rows into nested blocks by a unique, non-null integer id, without sampling or materializing."""
        # A non-nullable id avoids null filters that differ by level, so all levels reuse one shuffle.
        id_value = or_zero(col(id_col).cast("bigint"))
        blocks = {
            f"_block_{bits}": shiftright(id_value, bits) for bits in _ID_BLOCK_SHIFTS
        }
        return cls(df.withColumns(blocks), keys, [id_col], list(blocks))

    def with_running_totals(self, **amount_cols: str) -> DataFrame:
        """Add a per-group running total, including the current row, for each ``output_col=amount_col`` argument."""
        values = {name: col(amount_col) for name, amount_col in amount_cols.items()}
        return self._accumulate(
            values, F.sum, lambda a, b: or_zero(a) + or_zero(b), through=0
        ).drop(*self.slices)

    def with_previous_row(self, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` from the preceding row, or null for a group's first row."""
        values = {"previous": struct(*self.order, *columns)}
        return self._accumulate(values, F.max, greatest, through=-1).drop(*self.slices)

    def _accumulate(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        through: int,
    ) -> DataFrame:
        """Aggregate values from a group's first row to row offset ``through``; ``combine`` merges partial results."""
        partition_cols = [*self.keys, *self.slices]
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, through)
        )
        slice_aggs = {
            name: aggregate(value).over(window) for name, value in values.items()
        }
        if not self.slices:
            return self.rows.withColumns(slice_aggs)
        carry_cols = {name: f"{name}{self.slices[-1]}" for name in values}
        summaries = self.rows.groupBy(*partition_cols).agg(
            *(aggregate(values[name]).alias(carry_cols[name]) for name in values)
        )
        parent_level = OrderedGroups(
            summaries, self.keys, self.slices[-1:], self.slices[:-1]
        )
        carry_over = parent_level._accumulate(
            {name: col(name) for name in carry_cols.values()}, aggregate, combine, -1
        )
        combined = {
            name: combine(col(carry_cols[name]), slice_aggs[name]) for name in values
        }
        return (
            self.rows.join(carry_over, partition_cols)
            .withColumns(combined)
            .drop(*carry_cols.values())
        )
