"""spendscope: card-transaction cleaning, star-schema modelling and spend-spike
reporting as Spark DataFrame jobs.

The package is organised by role:

* ``spendscope.functions``  -- column expressions (business rules, parsing).
* ``spendscope.operators``  -- DataFrame -> DataFrame building blocks.
* ``spendscope.sources``    -- readers and writers (Parquet tables, raw CSV feeds, JDBC).
* ``spendscope.plans``      -- end-to-end batch jobs (daily run, backfill, validated load).
* ``spendscope.streaming``  -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
