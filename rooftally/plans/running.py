"""Running totals and previous/next values over ordered groups that may be too large for a single task.

Oversized groups are range-partitioned, so each window covers only one group within one partition. The state
carried between partitions is computed from one summary row per group and partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import materialise, materialise_as_parquet
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import unique_column_name
from rooftally.session import max_group_rows

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``. If set, ``part`` names the partition ID column for range-partitioned groups."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    part: str | None = None

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Materialise the input and range-partition only the groups that exceed the row limit."""
        stored = materialise(df)
        row_limit = max_group_rows(df.sparkSession)
        over_limit_df = (
            stored.frame.groupBy(*keys).count().filter(F.col("count") > row_limit)
        )
        if (
            stored.rows <= row_limit
            or not (large_groups := materialise(over_limit_df)).rows
        ):
            return OrderedGroups(stored.frame, keys, order)
        partitioned = OrderedGroups.cut(
            lookup(stored.frame, large_groups, keys, "left_semi"), keys, order
        )
        small_groups_df = lookup(stored.frame, large_groups, keys, "left_anti")
        return replace(
            partitioned,
            frame=partitioned.frame.unionByName(
                small_groups_df, allowMissingColumns=True
            ),
        )

    @staticmethod
    def cut(
        df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition all rows. ``df`` is scanned twice, so it should be materialised or cheap to compute."""
        partition_col = unique_column_name(df, "_part")
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            partition_col, F.spark_partition_id()
        )
        return OrderedGroups(
            materialise_as_parquet(partitioned_df).frame, keys, order, partition_col
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with any added columns, dropping the internal partition ID."""
        return self.frame.drop(self.part) if self.part else self.frame

    def with_totals_before(self, values: Mapping[str, Column]) -> "OrderedGroups":
        """Add a running total for each named value, excluding the current row (0 for a group's first row)."""
        local_totals = {
            name: F.zeroifnull(
                F.sum(value).over(self._rows().rowsBetween(*_PRECEDING_ROWS))
            )
            for name, value in values.items()
        }
        if not self.part:
            return replace(self, frame=self.frame.withColumns(local_totals))
        preceding_window = self._parts().rowsBetween(*_PRECEDING_ROWS)
        partition_totals_df = self._by_part().agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        offsets = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        )
        joined_df, carry_col = self._with_carry(
            partition_totals_df,
            F.when(F.count("*").over(preceding_window) > 0, offsets),
        )
        running_totals = {
            name: local_total + F.zeroifnull(F.col(carry_col)[name])
            for name, local_total in local_totals.items()
        }
        return replace(
            self, frame=joined_df.withColumns(running_totals).drop(carry_col)
        )

    def with_nearest(
        self, name: str, value: Column, later: bool = False
    ) -> "OrderedGroups":
        """Add the previous non-null ``value`` in the group, or the next one if ``later`` is true.

        The sort order must be given as column names.
        """

        def nearest_non_null(
            column: Column | str, partition_keys: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_keys).orderBy(
                *map(F.desc if later else F.asc, order)
            )
            return F.last(column, ignorenulls=True).over(
                window.rowsBetween(*_PRECEDING_ROWS)
            )

        if not self.part:
            return replace(
                self,
                frame=self.frame.withColumn(
                    name, nearest_non_null(value, self.keys, self.order)
                ),
            )
        boundary_value = (F.min_by if later else F.max_by)(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        joined_df, carry_col = self._with_carry(
            self._by_part().agg(boundary_value.alias(name)),
            nearest_non_null(name, self.keys, [self.part]),
        )
        local_value = nearest_non_null(value, [*self.keys, self.part], self.order)
        return replace(
            self,
            frame=joined_df.withColumn(name, F.coalesce(local_value, carry_col)).drop(
                carry_col
            ),
        )

    def _rows(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *filter(None, [self.part])).orderBy(
            *self.order
        )

    def _parts(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.part)

    def _by_part(self) -> GroupedData:
        return self.frame.filter(F.isnotnull(self.part)).groupBy(*self.keys, self.part)

    def _with_carry(
        self, summary_df: DataFrame, carry_expr: Column
    ) -> tuple[DataFrame, str]:
        join_key_col = unique_column_name(self.frame, "_place")
        carry_col = unique_column_name(self.frame, "_carry")
        join_key = F.struct(*self.keys, self.part)
        # Only one group can span each partition boundary, so the broadcast has at most one row per shuffle partition.
        carry_df = summary_df.select(
            join_key.alias(join_key_col), carry_expr.alias(carry_col)
        ).dropna(subset=carry_col)
        return (
            self.frame.join(
                F.broadcast(carry_df), join_key == F.col(join_key_col), "left"
            ).drop(join_key_col),
            carry_col,
        )


def exclusive_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Apply :meth:`OrderedGroups.with_totals_before` to groups known to be large, or to an entire table."""
    return OrderedGroups.cut(df, keys, order).with_totals_before(values).rows()
