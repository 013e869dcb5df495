"""shelfwise: retail operations and ML data preparation as Spark jobs.

Modules:

* ``sources``    -- typed readers for Parquet tables, CSV, JSON, binary files.
* ``operators``  -- reusable DataFrame transforms (dedupe, upsert, series windows,
                    interval joins, splits, published-table writes).
* ``functions``  -- column expressions (time rounding, MinHash sketches, row stats,
                    the declarative feature algebra).
* ``plans``      -- the jobs themselves, one module per business area.
* ``streaming``  -- Structured Streaming versions of the live jobs.

Every job is a function ``job(spark, source_dir) -> DataFrame`` that reads the
source tables under ``source_dir`` and returns its result; jobs that publish a
table write it under the session's warehouse folder first and return the table
as read back.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
