"""dunlin: Spark jobs for collecting overdue vehicle loans.

The package turns the raw feeds of a loan-collections business (daily loan
snapshots, charge ledgers, payments, repayment schedules, bot and agency call
logs, field allocations, auto-debit presentations and the monthly plan sheet)
into the tables a collections team reports from: cleaned snapshots, call
lists, channel attribution of charge payments, daily target curves, the
calling funnel and the daily master table of the collections pool.

Layout:

* ``sources``   declared schemas, table readers, validated ingestion and merges
* ``functions`` column expressions (dates, text, JSON paths, bucket schemes)
* ``operators`` ``DataFrame -> DataFrame`` building blocks
* ``plans``     end-to-end pipelines and ready-to-run jobs ``(spark, root)``
* ``streaming`` Structured Streaming versions of the call-day jobs
"""

from dunlin.config import RunConfig

__all__ = ["RunConfig"]
