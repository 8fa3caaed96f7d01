"""ledgerline: a retail order warehouse and its analytics, built on Spark DataFrames.

The package loads delimited order, return and manager files into a star schema,
adds later sales batches while setting aside lines it cannot key, and answers
questions about sales, profit, customers, delivery and returns.

Layout:

- ``functions``: Column helpers (label folding, lenient parsing, exact rounding, p-values).
- ``sources``: readers and writers (pipe-delimited staging files, sales batches, reports,
  the warehouse store).
- ``operators``: reusable DataFrame operators (dense ids, canonical members, cleaning,
  profiling, exact order statistics, statistical tests).
- ``plans``: the warehouse build, the incremental load, views, business questions,
  dashboard measures and analyses.
- ``streaming``: the incremental load as a Structured Streaming job.
- ``jobs``: one entry point per query, taking ``(spark, input_folder)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
