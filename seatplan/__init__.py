"""seatplan: class-schedule and room-utilization analytics on Apache Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst plans the whole report (filter pushdown,
column pruning, partial aggregation) and the work scales with the cluster.

Layout:

- ``sources``    reading schedule export lines, the registration feed, rooms,
                 and the key-tab-value report text format.
- ``functions``  column expressions: strict integers, tokens, pair labels,
                 utilization ratios.
- ``operators``  parsing, cleaning profiles, aggregations, year-over-year
                 trends, running extremes, feed state, room matching.
- ``plans``      whole jobs that read raw lines and write their reports.
- ``streaming``  incremental ingest and live totals with Structured Streaming.
- ``queries``    every report as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
