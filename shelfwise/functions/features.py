"""Declarative feature algebra.

A ``Feature`` is a name plus ``agg(when(all filters, base).otherwise(fallback))``,
where the filters and the aggregate are optional and the base may itself be a
feature. ``multiply`` turns one feature into one per value of a column, named
``<name>_<value>`` and filtered on that value; chaining multiplies again, so
three categories times three months give nine features. A ``FeatureSet``
compiles to a single ``groupBy().agg()`` (all aggregated features) followed by
one ``withColumns`` (row-level features), so any number of features costs one
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Feature:
    name: str
    base: object
    filters: tuple = field(default_factory=tuple)
    fallback: object = None
    agg: Aggregate | None = None

    def _base_column(self) -> Column:
        if isinstance(self.base, Feature):
            return self.base.row_column()
        if isinstance(self.base, str):
            return F.col(self.base)
        if isinstance(self.base, Column):
            return self.base
        return F.lit(self.base)

    def row_column(self) -> Column:
        """Row-level value: the base where every filter holds, else the fallback."""
        base = self._base_column()
        if not self.filters:
            return base
        cond = None
        for f in self.filters:
            cond = f if cond is None else (cond & f)
        fallback = None if isinstance(self.fallback, str) and self.fallback == "" else self.fallback
        other = fallback if isinstance(fallback, Column) else F.lit(fallback)
        return F.when(cond, base).otherwise(other)

    def column(self) -> Column:
        col = self.row_column()
        if self.agg is not None:
            col = self.agg(col)
        return col.alias(self.name)

    def __eq__(self, other: object) -> bool:
        """Equal when their definitions read the same; columns themselves can't be compared."""
        return isinstance(other, Feature) and repr(self) == repr(other)

    def __hash__(self) -> int:
        return hash(repr(self))

    @property
    def is_aggregate(self) -> bool:
        return self.agg is not None

    def with_filter(self, cond: Column, name: str | None = None) -> Feature:
        return replace(self, name=name or self.name, filters=(*self.filters, cond))

    def multiply(self, column: str, values: Iterable) -> FeatureSet:
        """One feature per value: ``<name>_<value>`` with filter ``column == value``."""
        return FeatureSet(tuple(self.with_filter(F.col(column) == F.lit(v), f"{self.name}_{v}") for v in values))

    def renamed(self, name: str) -> Feature:
        return replace(self, name=name)


@dataclass(frozen=True)
class FeatureSet:
    features: tuple[Feature, ...]

    def __add__(self, other: FeatureSet | Feature) -> FeatureSet:
        extra = other.features if isinstance(other, FeatureSet) else (other,)
        return FeatureSet(self.features + extra)

    def __iter__(self):
        return iter(self.features)

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def select(self, names: Sequence[str]) -> FeatureSet:
        """The features called ``names``, in that order."""
        by_name = {f.name: f for f in self.features}
        return FeatureSet(tuple(by_name[n] for n in names))

    def multiply(self, column: str, values: Iterable) -> FeatureSet:
        values = list(values)
        return FeatureSet(tuple(g for f in self.features for g in f.multiply(column, values)))

    def columns(self) -> list[Column]:
        return [f.column() for f in self.features]


def as_set(features) -> FeatureSet:
    if isinstance(features, FeatureSet):
        return features
    if isinstance(features, Feature):
        return FeatureSet((features,))
    return FeatureSet(tuple(features))


def compute_features(df: DataFrame, keys: Sequence[str], features) -> DataFrame:
    """Aggregate features per key in one ``agg``, then add row-level features in order.

    With no aggregated features every input row is kept. Duplicate feature
    names are rejected.
    """
    fs = as_set(features)
    names = fs.names
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"duplicate feature names: {dup}")
    aggs = [f for f in fs if f.is_aggregate]
    rows = [f for f in fs if not f.is_aggregate]
    out = df.groupBy(*keys).agg(*[f.column() for f in aggs]) if aggs else df
    if rows:
        out = out.withColumns({f.name: f.row_column() for f in rows})
    return out


def one_hot(df: DataFrame, column: str, values: Sequence[str], prefix: str = "is_") -> DataFrame:
    """One 0/1 column per listed value; other values and NULL give all zeros."""
    return df.withColumns({f"{prefix}{v}": F.when(F.col(column) == F.lit(v), 1).otherwise(0) for v in values})


def row_stats(columns: Sequence[str], prefix: str) -> list[Column]:
    """Row-wise min, max, mean and sample standard deviation across ``columns``.

    NULLs are skipped; the deviation needs at least two values.
    """
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in columns]))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = F.when(n > 0, total / n)
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.when(n > 1, F.sqrt(sq / (n - 1)))
    return [F.array_min(arr).alias(f"{prefix}_min"), F.array_max(arr).alias(f"{prefix}_max"),
            mean.alias(f"{prefix}_mean"), std.alias(f"{prefix}_stddev")]
