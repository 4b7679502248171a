"""Entry points for every analysis and job, of the form ``query(spark, data_dir) -> DataFrame``.

Monetary values are cast to double only after all aggregation, ranking and threshold checks. Queries
that write output take an ``out_dir``, which defaults to a new path under the shared directory.

The accompanying ``.sql`` files define the same results in plain, single-node SQL (DuckDB dialect).
They are the reference implementations that the Spark jobs are tested against.
"""
