"""Trip feature tables, lookup keys, training set and the fare model."""

import datetime as dt

import pytest
from pyspark.sql import Row

from shelfwise.functions.time import ceil_epoch
from shelfwise.operators.publish import read_published, write_table


def test_ceil_keeps_exact_boundaries(spark):
    df = spark.createDataFrame([Row(t=dt.datetime(2026, 1, 1, 0, 15)), Row(t=dt.datetime(2026, 1, 1, 0, 15, 0, 1))])
    got = [r[0] for r in df.select(ceil_epoch("t", 15)).collect()]
    base = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base + 900, base + 1800]
