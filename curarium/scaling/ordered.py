"""Order-dependent computations that avoid sorting the whole dataset in a single task.

Rows are range-partitioned into consecutive slices. Each slice is processed independently, seeded with
a one-row summary of the preceding slices. Spark recomputes range boundaries for every action, so the
slices are materialized before they are summarized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from curarium.functions import sql
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import equi_join, measure_key_distribution, get_split_count

_SLICE = "_slice"
_UNSLICED = -1


def _lookup_by_slice(values_by_slice: Mapping[int, int | None]) -> Column:
    """Build a column that maps each row's slice ID to the value collected for that slice."""
    values = [
        values_by_slice.get(slice_id)
        for slice_id in range(max(values_by_slice, default=0) + 1)
    ]
    literals = sql.array(
        ["NULL" if value is None else f"{value}L" for value in values], "bigint"
    )
    return F.expr(f"{literals}[{_SLICE}]")


def _assign_window_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign slice IDs by range, several per shuffle partition because a window hash-partitions them."""
    partitioned_df = df.repartitionByRange(get_split_count(df.sparkSession), *order)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using one shuffle. Ties are broken arbitrarily."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # These IDs are consecutive within a partition, so each slice only needs a constant offset.
    sliced_df = materialize(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE).agg(F.min(output_col), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = {
        slice_id: start - min_id
        for (slice_id, min_id, _), start in zip(slice_stats, starts, strict=False)
    }
    return sliced_df.withColumn(
        output_col, col(output_col) + _lookup_by_slice(offsets)
    ).drop(_SLICE)


def with_previous_value(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the next lower value of a column of distinct integers, or null for the minimum."""
    sliced_df = _assign_window_slices(df, [value_col])
    slice_max = dict(sorted(sliced_df.groupBy(_SLICE).max(value_col).collect()))
    previous_max = dict(zip(slice_max, [None, *slice_max.values()], strict=False))
    lag_in_slice = lag(value_col).over(Window.partitionBy(_SLICE).orderBy(value_col))
    return sliced_df.withColumn(
        output_col, coalesce(lag_in_slice, _lookup_by_slice(previous_max))
    ).drop(_SLICE)


@dataclass(frozen=True)
class OrderedWindow:
    """A skew-tolerant window for filling values forward or backward over the ordered rows of each key.

    Only hot keys are split into slices; the others use a regular window. Keys must not be null.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> OrderedWindow:
        """Build a window sorted by ``order``, nulls first. ``keys_like`` is a cheaper DataFrame with the same hot keys."""
        distribution = measure_key_distribution(
            df if keys_like is None else keys_like, keys
        )
        sliced_df = df.withColumn(_SLICE, lit(_UNSLICED))
        if distribution.hot_buckets:
            hot_df = _assign_window_slices(
                df.filter(distribution.is_hot()), [*keys, *order]
            )
            sliced_df = sliced_df.filter(~distribution.is_hot()).unionByName(hot_df)
        return cls(sliced_df, keys, order, bool(distribution.hot_buckets))

    @property
    def rows(self) -> DataFrame:
        """The input rows, with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def with_previous(self, exprs: Mapping[str, str]) -> OrderedWindow:
        """Add a column per named SQL expression, holding its nearest non-null value among the preceding rows."""
        return self._carry(exprs, "ASC", "max_by")

    def with_next(self, exprs: Mapping[str, str]) -> OrderedWindow:
        """Add a column per named SQL expression, holding its nearest non-null value among the following rows."""
        # Reverse the sort to look ahead, because Spark rescans an UNBOUNDED FOLLOWING frame for every row.
        return self._carry(exprs, "DESC", "min_by")

    def _carry(
        self, exprs: Mapping[str, str], direction: str, boundary_agg: str
    ) -> OrderedWindow:
        slice_keys = [*self.keys, _SLICE]
        fill_exprs = {
            name: _last_non_null_sql(expr, slice_keys, self.order, direction)
            for name, expr in exprs.items()
        }
        df = self.sliced
        if self.has_hot_keys:
            sort_key = f"struct({', '.join(self.order)})"
            last_values = [
                f"{boundary_agg}({e}, IF({e} IS NULL, NULL, {sort_key})) AS {name}"
                for name, e in exprs.items()
            ]
            boundaries_df = (
                df.filter(f"{_SLICE} != {_UNSLICED}")
                .groupBy(slice_keys)
                .agg(*map(F.expr, last_values))
            )
            carryover_sql = ", ".join(
                f"{_last_non_null_sql(name, self.keys, [_SLICE], direction)} AS {name}"
                for name in exprs
            )
            df = equi_join(
                df,
                boundaries_df.selectExpr(
                    *slice_keys, f"struct({carryover_sql}) AS _handed"
                ),
                slice_keys,
                "left",
            )
            fill_exprs = {
                name: f"coalesce({expr}, _handed.{name})"
                for name, expr in fill_exprs.items()
            }
        filled_df = df.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in fill_exprs.items()]
        )
        return replace(self, sliced=filled_df.drop("_handed"))


def _last_non_null_sql(
    expr: str, keys: Sequence[str], order: Sequence[str], direction: str
) -> str:
    """Build SQL for the last non-null value among the preceding rows, excluding the current row."""
    ordering = ", ".join(f"{name} {direction}" for name in order)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"last({expr}) IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering} {frame})"
