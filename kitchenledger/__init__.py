"""Order and delivery analytics on Spark.

The library turns the raw exports of a delivery kitchen (order lines, deliveries,
couriers, ratings and the menu tables) into typed DataFrames and answers the
kitchen's operational questions with DataFrame jobs: order volumes, courier
performance, ingredient usage, item labels, revenue, profit and rating checks.

Layout:

* ``sources``    declared schemas, raw readers and catalog tables
* ``functions``  column expressions (text parsing, time buckets, money)
* ``operators``  reusable DataFrame steps (cleaning, delivered lines, lookups)
* ``plans``      the analyses, one function per question
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       ``(spark, root)`` entry points that read the tables under
                 ``root`` and run one analysis each
"""

__version__ = "0.1.0"
