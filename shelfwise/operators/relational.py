"""Generic relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Written as a ``max`` over a struct, so it aggregates partially on the map
    side and a hot key costs no more than a cold one.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_v_{c}") for c in keep])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in keep])


def between_times(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col < end``; either bound may be omitted."""
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(col) < F.lit(end))
    return df


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def hash_unit(*cols) -> Column:
    """Repeatable pseudo-uniform value in [0, 1) derived only from ``cols``."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select exactly ``types``' columns, in order, cast to the given types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
