"""Operational reporting on Spark.

Reports over marketplace orders, a student-loan book, a care provider's
general ledger and document log, a census extract and a sheet of contact
cells.  Every report is a plain function from DataFrames (or a folder of
Parquet tables) to a DataFrame, built from built-in Spark expressions so
that Catalyst can prune, push down and plan it for any data size.

Layout:

* ``sources``   - table loading, CSV and JDBC readers, table writers.
* ``functions`` - column expressions (dates, text, money).
* ``operators`` - reusable DataFrame operators (dedupe, latest-per-key,
  global numbering, profiling, naive Bayes, histograms).
* ``plans``     - the reports, one module per business area.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
