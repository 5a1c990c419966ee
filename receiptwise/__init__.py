"""receiptwise: data quality and analytics for shopping-receipt rewards data on Spark.

The package audits raw newline-delimited JSON landing files, loads them into a
star-schema warehouse (users, manufacturers, brands, dates, receipts, receipt
lines), checks the warehouse for broken keys and inconsistent totals, and
answers business questions about brands, statuses and new users.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so it runs unchanged on a laptop or on a cluster.

Layout:

* ``sources``   -- readers for landing lines, NDJSON files and warehouse tables.
* ``functions`` -- column expressions: strict JSON validation, JSON kinds,
                   numeric strings, epoch-millisecond dates.
* ``operators`` -- raw-record audit rules, warehouse checks, profiles, sketches.
* ``plans``     -- business questions, warehouse builders, merges and jobs.
* ``streaming`` -- Structured Streaming versions of the audit and the merges.
* ``runs``      -- one function per named query, taking (spark, folder).
"""

__version__ = "0.1.0"
