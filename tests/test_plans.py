"""Physical plan checks: native jobs stay in the JVM and never form Cartesian products."""

import pytest

from shelfwise.plans import  shelf
from shelfwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from pyspark.sql import functions as F
    lines = read_table(spark, sf_small, "change_lines").filter(F.col("store_id") == 1000).select("item_id")
    plan = _plan(lines)
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,1000)]" in plan
    assert "ReadSchema: struct<item_id:bigint,store_id:bigint>" in plan


def test_shelf_chain_shuffles_the_panel_once(spark, sf_small):
    plan = _plan(shelf._oos_select(shelf.out_of_stock_alerts(read_table(spark, sf_small, "daily_stock"),
                                                            read_table(spark, sf_small, "lead_times"))))
    # One shuffle of the panel by series; every window, the per-series arrays and the
    # recurrences reuse it. The small lead-time table is aggregated and broadcast.
    assert plan.count("Exchange hashpartitioning(store_id, sku") <= 2
    assert "Python" not in plan and "Pandas" not in plan
    assert "CartesianProduct" not in plan
