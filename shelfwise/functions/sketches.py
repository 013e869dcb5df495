"""MinHash signatures as ordinary Spark aggregates.

Slot ``i`` of a group's signature is the minimum of hash function ``i`` over
the group's values. Each slot is a plain ``min`` aggregate, so signatures
combine partially on the map side, merge by slot-wise minimum, and never hold
a group's values in memory. Hash function ``i`` is 64-bit xxHash of the value
seeded through the slot number, masked to 32 bits, so ``max_hash = 2**32 - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 64
MAX_HASH = (1 << 32) - 1


def slot_hashes(value: Column, k: int = SLOTS) -> list[Column]:
    """The ``k`` hash values of ``value`` (NULL for a NULL or empty value)."""
    usable = value.isNotNull() & (value.cast("string") != "")
    return [F.when(usable, F.xxhash64(F.lit(i), value).bitwiseAND(F.lit(MAX_HASH))) for i in range(k)]


def signature_aggs(value: Column, k: int = SLOTS, where: Column | None = None) -> list[Column]:
    """``k`` ``min`` aggregates forming the signature (optionally of rows matching ``where``)."""
    hashes = slot_hashes(value, k)
    if where is not None:
        hashes = [F.when(where, h) for h in hashes]
    return [F.min(h).alias(f"_slot{i}") for i, h in enumerate(hashes)]


def signature(prefix: str = "_slot", k: int = SLOTS) -> Column:
    return F.array(*[F.col(f"{prefix}{i}") for i in range(k)])


def cardinality(sig: Column, k: int = SLOTS) -> Column:
    """Distinct-count estimate of a signature: ``round(k / sum(slot / max_hash) - 1)``."""
    total = F.aggregate(sig, F.lit(0.0), lambda acc, x: acc + x.cast("double") / F.lit(float(MAX_HASH)))
    return F.round(F.lit(float(k)) / total - 1).cast("bigint")


def jaccard(a: Column, b: Column, k: int = SLOTS) -> Column:
    """Share of slots where two signatures agree."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x).cast("double") / k


def union(a: Column, b: Column) -> Column:
    """Signature of the union: slot-wise minimum (a missing side is skipped)."""
    return F.zip_with(a, b, lambda x, y: F.least(x, y))
