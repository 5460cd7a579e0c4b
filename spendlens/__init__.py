"""spendlens: spending-ledger analytics for many users at once, on Spark.

Every report is a lazy DataFrame keyed by ``user_id``.  Modules:

* ``sources``   – read the stored tables, exchange rates, backups; write exports.
* ``functions`` – column expressions and fixed value lists shared by all jobs.
* ``operators`` – DataFrame -> DataFrame building blocks (conversion, reports,
  validation, table changes, forecasting).
* ``plans``     – runnable jobs that read a folder of tables and return or write results.
* ``streaming`` – Structured Streaming versions of the submission and edit jobs.
"""

__version__ = "0.1.0"
