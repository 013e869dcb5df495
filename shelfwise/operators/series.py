"""Per-series window helpers and grouped recurrences.

A series is a key (e.g. store and sku) with one row per date. All helpers share
one window partitioning, so Spark sorts each series once and evaluates the
whole chain of window columns without further shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import ship_package


def ordered(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def running(keys, order) -> WindowSpec:
    """Frame from the first row of the series to the current row."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(keys, order, preceding: int) -> WindowSpec:
    """The current row and ``preceding`` rows before it."""
    return ordered(keys, order).rowsBetween(-preceding, Window.currentRow)


def earlier(keys, order) -> WindowSpec:
    """Strictly earlier rows of the series."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def whole(keys) -> WindowSpec:
    return Window.partitionBy(*keys)


def forward_fill(value: Column, keys, order) -> Column:
    """Last non-NULL ``value`` up to and including the current row."""
    return F.last(value, ignorenulls=True).over(running(keys, order))


def streak(is_member: Column, keys, order) -> Column:
    """Length of the run of consecutive member rows ending at the current row (0 off-run)."""
    rn = F.row_number().over(ordered(keys, order))
    last_break = F.max(F.when(~is_member, rn)).over(running(keys, order))
    return (rn - F.coalesce(last_break, F.lit(0))).cast("int")


def remaining_sum(value: Column, keys, order) -> Column:
    """Sum of ``value`` over the later rows of the series (NULLs skipped, 0 when none).

    Taken as the running sum from the end, which adds each row once; a frame that
    reaches to the end would be summed anew for every row.
    """
    from_end = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(from_end), F.lit(0))


def per_series(df: DataFrame, keys: Sequence[str], order: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
               added: Sequence[T.StructField]) -> DataFrame:
    """Run ``fn`` on each series as one date-ordered pandas frame and append the
    ``added`` columns it computes. Memory is bounded by the longest series."""
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + list(added))

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        return fn(pdf)

    return df.groupBy(*keys).applyInPandas(apply, schema)
